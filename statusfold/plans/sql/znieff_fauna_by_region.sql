-- Determinance flag and distinct remarks (first occurrences, joined by ' ; ') per former region and taxon.
WITH regions AS (
  SELECT anc_reg AS REGION, arg_min(reg, ord) AS reg FROM territories GROUP BY anc_reg
), region_labels AS (
  SELECT DISTINCT REGION, label FROM (
    SELECT REGION, REGION AS label FROM regions UNION ALL SELECT REGION, reg AS label FROM regions
  )
), all_labels AS (
  SELECT DISTINCT REGION, label FROM (
    SELECT REGION, label FROM region_labels
    UNION ALL SELECT anc_reg AS REGION, dep AS label FROM territories
  )
), facts AS (
  SELECT l.REGION, s.ord, s.CD_REF, s.RQ_STATUT
  FROM statuses s JOIN all_labels l ON s.LB_ADM_TR = l.label
  WHERE s.REGNE = 'Animalia' AND s.LB_TYPE_STATUT = 'ZNIEFF Déterminantes'
), firsts AS (
  SELECT REGION, CD_REF, RQ_STATUT, min(ord) AS first_ord FROM facts
  WHERE RQ_STATUT IS NOT NULL AND RQ_STATUT <> '' GROUP BY REGION, CD_REF, RQ_STATUT
), groups AS (SELECT DISTINCT REGION, CD_REF FROM facts)
SELECT g.REGION, g.CD_REF, 'Oui' AS ZNIEFF,
       coalesce((SELECT string_agg(f.RQ_STATUT, ' ; ' ORDER BY f.first_ord) FROM firsts f
                 WHERE f.REGION = g.REGION AND f.CD_REF IS NOT DISTINCT FROM g.CD_REF), '') AS ZNIEFF_det
FROM groups g
