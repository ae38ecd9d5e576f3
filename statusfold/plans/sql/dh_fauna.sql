-- DH (first occurrence of each code, NULL as NA) and DH_det (remarks in source order) per taxon.
WITH facts AS (
  SELECT * FROM statuses WHERE REGNE = 'Animalia' AND LB_TYPE_STATUT = 'Directive Habitat' AND LB_ADM_TR IN ('France métropolitaine', 'France')
), firsts AS (
  SELECT CD_REF, CODE_STATUT, min(ord) AS first_ord FROM facts GROUP BY CD_REF, CODE_STATUT
), code_lists AS (
  SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY first_ord) AS "DH"
  FROM firsts GROUP BY CD_REF
), remark_lists AS (
  SELECT CD_REF, coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS "DH_det"
  FROM facts GROUP BY CD_REF
)
SELECT c.CD_REF, c."DH", r."DH_det"
FROM code_lists c JOIN remark_lists r ON c.CD_REF IS NOT DISTINCT FROM r.CD_REF
