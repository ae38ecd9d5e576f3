-- LRN and LRN_det per taxon: codes in source order (NULL as NA), remarks other than NULL and ''.
SELECT CD_REF,
       string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS "LRN",
       coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS "LRN_det"
FROM statuses
WHERE REGNE = 'Animalia' AND LB_TYPE_STATUT = 'Liste rouge nationale' AND LB_ADM_TR IN ('France métropolitaine', 'France') AND CLASSE <> 'Aves'
GROUP BY CD_REF
