-- Seasonal bird red list per taxon: status and criteria in source order, NULL as NA, no filtering.
SELECT CD_REF,
       string_agg(coalesce(STATUT, 'NA'), ', ' ORDER BY ord) AS LRN_N,
       string_agg(coalesce(CRITERES, 'NA'), ', ' ORDER BY ord) AS LRN_N_det
FROM bird_redlists
WHERE season = 'N' AND RANG <> 'POP'
GROUP BY CD_REF
