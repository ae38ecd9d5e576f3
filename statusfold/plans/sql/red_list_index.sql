-- Red List Index per list and group: taxa named by the new registry, heaviest category per release.
WITH weights(code, w) AS (
  VALUES ('LC', 0), ('NT', 1), ('VU', 2), ('EN', 3), ('CR', 4), ('RE', 5), ('EW', 5), ('EX', 5)
), lines AS (
  SELECT 'new' AS side, LB_TYPE_STATUT, LB_ADM_TR, CD_REF, CODE_STATUT FROM statuses
  UNION ALL SELECT 'old', LB_TYPE_STATUT, LB_ADM_TR, CD_REF, CODE_STATUT FROM previous_statuses
), per_taxon AS (
  SELECT l.LB_TYPE_STATUT, l.LB_ADM_TR, t.CD_REF AS taxon,
    max(w) FILTER (side = 'new') AS new_w, max(w) FILTER (side = 'old') AS old_w
  FROM lines l JOIN weights ON code = l.CODE_STATUT JOIN taxa t ON t.CD_NOM = l.CD_REF
  WHERE l.LB_TYPE_STATUT IN ('Liste rouge nationale', 'Liste rouge régionale') AND t.CD_REF IS NOT NULL
  GROUP BY ALL
)
SELECT LB_TYPE_STATUT, LB_ADM_TR, GROUP2_INPN, count(*) AS taxa,
  count(*) FILTER (new_w > old_w) AS worsened, count(*) FILTER (new_w < old_w) AS improved,
  1 - sum(old_w)::DOUBLE / (5 * count(*)) AS old_index, 1 - sum(new_w)::DOUBLE / (5 * count(*)) AS new_index
FROM per_taxon LEFT JOIN taxa ON CD_NOM = taxon
WHERE new_w IS NOT NULL AND old_w < 5
GROUP BY LB_TYPE_STATUT, LB_ADM_TR, GROUP2_INPN
