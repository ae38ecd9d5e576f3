-- Every checklist taxon climbs to higher taxa until it meets a protection, itself first.
WITH RECURSIVE facts AS (
  SELECT 'fauna' AS dataset, * FROM statuses WHERE REGNE = 'Animalia' AND LB_ADM_TR IN ('France métropolitaine', 'France')
  UNION ALL SELECT 'flora', * FROM statuses WHERE REGNE = 'Plantae' AND LB_TYPE_STATUT <> 'Directive Oiseaux'
), named AS (
  SELECT dataset, CD_REF, ord, coalesce(CODE_STATUT, 'NA') AS code,
    CASE LB_TYPE_STATUT WHEN 'Protection nationale' THEN 'PN' WHEN 'Directive Habitat' THEN 'DH' WHEN 'Directive Oiseaux' THEN 'DO' END AS field
  FROM facts WHERE CD_REF IS NOT NULL
), items AS (
  SELECT * FROM named WHERE field = 'PN'
  UNION ALL SELECT dataset, CD_REF, min(ord), code, field FROM named WHERE field IN ('DH', 'DO') GROUP BY dataset, CD_REF, code, field
), own AS (
  SELECT dataset, field, CD_REF, string_agg(code, ', ' ORDER BY ord) AS value FROM items GROUP BY ALL HAVING value <> ''
), present AS (
  SELECT * FROM taxa WHERE CD_NOM = CD_REF AND FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
), listed AS (
  SELECT 'fauna' AS dataset, CD_REF FROM present
  WHERE REGNE = 'Animalia' AND RANG IN ('ES', 'SSES', 'VAR', 'SVAR', 'FO')
    AND (ORDRE IN ('Orthoptera', 'Coleoptera', 'Odonata', 'Lepidoptera', 'Chiroptera') OR CLASSE IN ('Amphibia', 'Aves')
      OR GROUP2_INPN = 'Reptiles' OR (CLASSE = 'Mammalia' AND ORDRE NOT IN ('', 'Chiroptera') AND HABITAT IN (3, 8)))
  UNION ALL SELECT 'flora', CD_REF FROM present
  WHERE REGNE = 'Plantae' AND RANG IN ('FM', 'GN', 'ES', 'SSES', 'VAR', 'SVAR', 'FO')
), parents AS (
  SELECT a.CD_NOM AS child, b.CD_REF AS parent FROM taxa a JOIN taxa b ON b.CD_NOM = a.CD_SUP WHERE b.CD_REF IS NOT NULL
), chain AS (
  SELECT dataset, CD_REF, CD_REF AS member, 0 AS steps, [CD_REF] AS seen FROM listed
  UNION ALL
  SELECT dataset, CD_REF, parent, steps + 1, list_append(seen, parent)
  FROM chain JOIN parents ON child = member WHERE NOT list_contains(seen, parent)
)
SELECT c.dataset, c.CD_REF, field, arg_min(value, steps) AS value, arg_min(member, steps) AS source_ref, min(steps) AS steps
FROM chain c JOIN own ON own.dataset = c.dataset AND own.CD_REF = c.member
GROUP BY c.dataset, c.CD_REF, field
