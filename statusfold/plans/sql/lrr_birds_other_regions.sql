-- Registry red list of birds as breeding status, for former regions without a bird patch.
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
  SELECT l.REGION, s.ord, s.CD_REF, s.CODE_STATUT, s.RQ_STATUT
  FROM statuses s JOIN region_labels l ON s.LB_ADM_TR = l.label JOIN regions r ON r.REGION = l.REGION
  WHERE s.REGNE = 'Animalia' AND s.LB_TYPE_STATUT = 'Liste rouge régionale' AND s.CLASSE = 'Aves'
    AND r.REGION <> 'Provence-Alpes-Côte-d''Azur' AND r.reg <> 'Auvergne-Rhône-Alpes'
)
SELECT REGION, CD_REF,
       string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRR_N,
       coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS LRR_N_det,
       CAST(NULL AS VARCHAR) AS LRR_H, CAST(NULL AS VARCHAR) AS LRR_H_det,
       CAST(NULL AS VARCHAR) AS LRR_P, CAST(NULL AS VARCHAR) AS LRR_P_det
FROM facts GROUP BY REGION, CD_REF
