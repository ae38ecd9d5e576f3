-- The AURA bird patch copied to each AURA former region other than PACA, names resolved.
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
), target AS (
  SELECT REGION FROM regions WHERE reg = 'Auvergne-Rhône-Alpes' AND REGION <> 'Provence-Alpes-Côte-d''Azur'
)
SELECT a.REGION, t.CD_REF, p.LRR_N, p.LRR_N_det, p.LRR_H, p.LRR_H_det, p.LRR_P, p.LRR_P_det
FROM bird_patch_aura p CROSS JOIN target a LEFT JOIN taxa t ON t.CD_NOM = p.CD_NOM
