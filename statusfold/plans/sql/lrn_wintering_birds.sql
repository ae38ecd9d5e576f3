-- Seasonal bird red list per taxon: status and criteria in source order, NULL as NA, no filtering.
SELECT CD_REF,
       string_agg(coalesce(STATUT, 'NA'), ', ' ORDER BY ord) AS LRN_H,
       string_agg(coalesce(CRITERES, 'NA'), ', ' ORDER BY ord) AS LRN_H_det
FROM bird_redlists
WHERE season = 'H' AND RANG <> 'POP'
GROUP BY CD_REF
