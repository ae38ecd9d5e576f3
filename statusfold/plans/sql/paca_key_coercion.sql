-- The PACA patch's typed key text and its whole-number reading.
SELECT ord, CD_NOM AS CD_NOM_text,
  CASE WHEN num = floor(num) THEN CAST(num AS BIGINT) END AS CD_NOM
FROM (SELECT *, TRY_CAST(regexp_replace(CD_NOM, '^\s+|\s+$', '', 'g') AS DOUBLE) AS num FROM bird_patch_paca)
