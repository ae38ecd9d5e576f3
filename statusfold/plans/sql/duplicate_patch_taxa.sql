-- Accepted taxa held by two or more lines of one patch.
WITH lines AS (
  SELECT 'redlist_patch_aura' AS patch, ord, CD_NOM, CAST(CD_NOM AS VARCHAR) AS name_text, LB_NOM FROM redlist_patch_aura
  UNION ALL SELECT 'bird_patch_aura', ord, CD_NOM, CAST(CD_NOM AS VARCHAR), LB_NOM FROM bird_patch_aura
  UNION ALL SELECT 'bird_patch_paca', ord,
    CASE WHEN num = floor(num) THEN CAST(num AS BIGINT) END, CD_NOM, LB_NOM
  FROM (SELECT *, TRY_CAST(regexp_replace(CD_NOM, '^\s+|\s+$', '', 'g') AS DOUBLE) AS num FROM bird_patch_paca)
), resolved AS (
  SELECT l.*, t.CD_REF, t.CD_NOM IS NOT NULL AS known FROM lines l LEFT JOIN taxa t ON t.CD_NOM = l.CD_NOM
)
SELECT patch, CD_REF, count(*) AS lines, list_sort(list(ord)) AS ords, count(DISTINCT CD_NOM) AS names
FROM resolved WHERE CD_REF IS NOT NULL GROUP BY patch, CD_REF HAVING count(*) >= 2
