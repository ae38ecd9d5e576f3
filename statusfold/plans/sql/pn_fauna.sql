-- PN and PN_det per taxon: codes in source order (NULL as NA), remarks other than NULL and ''.
SELECT CD_REF,
       string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS "PN",
       coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS "PN_det"
FROM statuses
WHERE REGNE = 'Animalia' AND LB_TYPE_STATUT = 'Protection nationale' AND LB_ADM_TR IN ('France métropolitaine', 'France')
GROUP BY CD_REF
