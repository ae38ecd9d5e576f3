-- The PACA bird patch for the PACA former region; typed keys read as whole numbers, then resolved.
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
  SELECT REGION FROM regions WHERE REGION = 'Provence-Alpes-Côte-d''Azur'
), keyed AS (
  SELECT p.*, TRY_CAST(regexp_replace(p.CD_NOM, '^\s+|\s+$', '', 'g') AS DOUBLE) AS num FROM bird_patch_paca p
)
SELECT a.REGION, t.CD_REF, k.LRR_N, k.LRR_N_det, k.LRR_H, k.LRR_H_det, k.LRR_P, k.LRR_P_det
FROM keyed k CROSS JOIN target a
LEFT JOIN taxa t ON t.CD_NOM = CASE WHEN k.num = floor(k.num) THEN CAST(k.num AS BIGINT) END
