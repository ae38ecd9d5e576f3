-- Source of each former region's bird and red-list rows, first matching rule wins.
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
SELECT REGION, reg,
  CASE WHEN REGION = 'Provence-Alpes-Côte-d''Azur' THEN 'paca_patch'
       WHEN reg = 'Auvergne-Rhône-Alpes' THEN 'aura_patch' ELSE 'registry' END AS bird_source,
  CASE WHEN reg = 'Auvergne-Rhône-Alpes' THEN 'aura_override' ELSE 'registry' END AS lrr_source
FROM regions
