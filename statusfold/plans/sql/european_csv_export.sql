-- The national bird red lists as European CSV lines: header, then rows in source order.
SELECT CAST(0 AS BIGINT) AS line_no, '"ord";"season";"CD_REF";"LB_NOM";"RANG";"STATUT";"CRITERES"' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY ord),
  coalesce(CAST(ord AS VARCHAR), 'NA') || ';' || coalesce('"' || replace(season, '"', '""') || '"', 'NA') || ';' ||
  coalesce(CAST(CD_REF AS VARCHAR), 'NA') || ';' || coalesce('"' || replace(LB_NOM, '"', '""') || '"', 'NA') || ';' || coalesce('"' || replace(RANG, '"', '""') || '"', 'NA') || ';' ||
  coalesce('"' || replace(STATUT, '"', '""') || '"', 'NA') || ';' || coalesce('"' || replace(CRITERES, '"', '""') || '"', 'NA')
FROM bird_redlists
