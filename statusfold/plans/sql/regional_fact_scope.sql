-- Regional red-list and protection lines per former region they reach, once each.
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
)
SELECT DISTINCT l.REGION, s.ord FROM statuses s JOIN region_labels l ON s.LB_ADM_TR = l.label
WHERE s.REGNE IN ('Animalia', 'Plantae') AND s.LB_TYPE_STATUT IN ('Liste rouge régionale', 'Protection régionale')
