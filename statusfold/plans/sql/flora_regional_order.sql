-- Publication position of each flora regional row: region name, then taxon id (NULL last).
WITH rows AS (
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
  ),
  scoped AS (
    SELECT l.REGION, s.*
    FROM statuses s JOIN region_labels l ON s.LB_ADM_TR = l.label
    WHERE s.REGNE = 'Plantae'
  ),
  pr AS (
    SELECT REGION, CD_REF,
           string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS PR,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS PR_det
    FROM scoped WHERE LB_TYPE_STATUT = 'Protection régionale' GROUP BY REGION, CD_REF
  ),
  lrr AS (
    SELECT REGION, CD_REF,
           string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRR,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS LRR_det
    FROM scoped WHERE LB_TYPE_STATUT = 'Liste rouge régionale' GROUP BY REGION, CD_REF
  ),
  pairs AS (
    SELECT t.anc_reg AS REGION, t.dep, s.ord, s.CD_REF, s.CODE_STATUT, s.RQ_STATUT
    FROM statuses s JOIN territories t ON t.dep = s.LB_ADM_TR
    WHERE s.REGNE = 'Plantae' AND s.LB_TYPE_STATUT = 'Protection départementale'
  ),
  fragments AS (
    SELECT REGION, dep, CD_REF,
      dep || ' : ' || string_agg(coalesce(CODE_STATUT, 'NA'), ' , ' ORDER BY ord) AS fragment,
      coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS fragment_det
    FROM pairs GROUP BY REGION, dep, CD_REF
  ),
  pd AS (
    SELECT REGION, CD_REF, string_agg(fragment, ', ' ORDER BY dep) AS PD,
      coalesce(string_agg(nullif(fragment_det, ''), ', ' ORDER BY dep), '') AS PD_det
    FROM fragments GROUP BY REGION, CD_REF
  ),
  znieff_facts AS (
    SELECT l.REGION, s.ord, s.CD_REF, s.RQ_STATUT
    FROM statuses s JOIN all_labels l ON s.LB_ADM_TR = l.label
    WHERE s.REGNE = 'Plantae' AND s.LB_TYPE_STATUT = 'ZNIEFF Déterminantes'
  ),
  znieff_firsts AS (
    SELECT REGION, CD_REF, RQ_STATUT, min(ord) AS first_ord FROM znieff_facts
    WHERE RQ_STATUT IS NOT NULL AND RQ_STATUT <> '' GROUP BY REGION, CD_REF, RQ_STATUT
  ),
  znieff AS (
    SELECT g.REGION, g.CD_REF, 'Oui' AS ZNIEFF,
           coalesce((SELECT string_agg(f.RQ_STATUT, ' ; ' ORDER BY f.first_ord) FROM znieff_firsts f
                     WHERE f.REGION = g.REGION AND f.CD_REF IS NOT DISTINCT FROM g.CD_REF), '') AS ZNIEFF_det
    FROM (SELECT DISTINCT REGION, CD_REF FROM znieff_facts) g
  ),
  m1 AS (
    SELECT coalesce(a.REGION, b.REGION) AS REGION, coalesce(a.CD_REF, b.CD_REF) AS CD_REF,
           a.PR, a.PR_det, b.LRR, b.LRR_det
    FROM pr a FULL OUTER JOIN lrr b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
  ),
  m2 AS (
    SELECT coalesce(a.REGION, b.REGION) AS REGION, coalesce(a.CD_REF, b.CD_REF) AS CD_REF,
           a.PR, a.PR_det, a.LRR, a.LRR_det, b.PD, b.PD_det
    FROM m1 a FULL OUTER JOIN pd b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
  ),
  m3 AS (
    SELECT coalesce(a.REGION, b.REGION) AS REGION, coalesce(a.CD_REF, b.CD_REF) AS CD_REF,
           a.PR, a.PR_det, a.LRR, a.LRR_det, a.PD, a.PD_det, b.ZNIEFF, b.ZNIEFF_det
    FROM m2 a FULL OUTER JOIN znieff b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
  )
  SELECT REGION, CD_REF, nullif(PR, '') AS PR, nullif(PR_det, '') AS PR_det,
         nullif(LRR, '') AS LRR, nullif(LRR_det, '') AS LRR_det,
         nullif(PD, '') AS PD, nullif(PD_det, '') AS PD_det,
         nullif(ZNIEFF, '') AS ZNIEFF, nullif(ZNIEFF_det, '') AS ZNIEFF_det
  FROM m3
)
SELECT REGION, CD_REF, row_number() OVER (ORDER BY REGION, CD_REF NULLS LAST) AS position FROM rows
