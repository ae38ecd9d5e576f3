-- Labels under which a fact reaches a former region: its names (scope region) and departments.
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
SELECT DISTINCT REGION, label, 'region' AS scope FROM region_labels
UNION
SELECT DISTINCT anc_reg AS REGION, dep AS label, 'department' AS scope FROM territories
