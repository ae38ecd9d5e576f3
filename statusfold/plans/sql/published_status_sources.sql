-- Documents behind each published status column, with the number of status lines taken from each.
WITH present AS (
  SELECT * FROM taxa WHERE CD_NOM = CD_REF AND FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
), listed AS (
  SELECT CD_REF FROM present
  WHERE REGNE = 'Animalia' AND RANG IN ('ES', 'SSES', 'VAR', 'SVAR', 'FO')
    AND (ORDRE IN ('Orthoptera', 'Coleoptera', 'Odonata', 'Lepidoptera', 'Chiroptera') OR CLASSE IN ('Amphibia', 'Aves')
      OR GROUP2_INPN = 'Reptiles' OR (CLASSE = 'Mammalia' AND ORDRE NOT IN ('', 'Chiroptera') AND HABITAT IN (3, 8)))
), listed_flora AS (
  SELECT CD_REF FROM present WHERE REGNE = 'Plantae' AND RANG IN ('FM', 'GN', 'ES', 'SSES', 'VAR', 'SVAR', 'FO')
), regions AS (
  SELECT anc_reg, arg_min(reg, ord) AS reg FROM territories GROUP BY anc_reg
), labels AS (
  SELECT anc_reg AS REGION, unnest([anc_reg, reg]) AS label, true AS own FROM regions
  UNION ALL SELECT anc_reg, dep, false FROM territories
), reached AS (
  SELECT s.ord, REGION, bool_or(own) AS own, bool_or(NOT own) AS by_dep, any_value(r.reg) AS reg
  FROM statuses s JOIN labels ON LB_ADM_TR = label JOIN regions r ON r.anc_reg = REGION GROUP BY s.ord, REGION
), cited AS (
  SELECT 'fauna' AS dataset, NULL AS REGION, ord,
    CASE WHEN LB_TYPE_STATUT = 'Protection nationale' THEN 'PN' WHEN LB_TYPE_STATUT = 'Directive Habitat' THEN 'DH'
         WHEN LB_TYPE_STATUT = 'Directive Oiseaux' THEN 'DO'
         WHEN LB_TYPE_STATUT = 'Liste rouge nationale' AND CLASSE <> 'Aves' THEN 'LRN' END AS field
  FROM statuses
  WHERE REGNE = 'Animalia' AND LB_ADM_TR IN ('France métropolitaine', 'France') AND CD_REF IN (SELECT CD_REF FROM listed)
  UNION ALL SELECT 'flora', NULL, ord,
    CASE LB_TYPE_STATUT WHEN 'Protection nationale' THEN 'PN' WHEN 'Directive Habitat' THEN 'DH' WHEN 'Liste rouge nationale' THEN 'LRN' END
  FROM statuses WHERE REGNE = 'Plantae' AND CD_REF IN (SELECT CD_REF FROM listed_flora)
  UNION ALL SELECT 'fauna', REGION, ord,
    CASE WHEN LB_TYPE_STATUT = 'ZNIEFF Déterminantes' THEN 'ZNIEFF'
         WHEN NOT own THEN NULL
         WHEN LB_TYPE_STATUT = 'Protection régionale' THEN 'PR'
         WHEN LB_TYPE_STATUT <> 'Liste rouge régionale' THEN NULL
         WHEN reg = 'Auvergne-Rhône-Alpes' THEN
           CASE WHEN coalesce(CLASSE, '') NOT IN ('Aves', 'Mammalia', 'Amphibia') AND GROUP2_INPN <> 'Reptiles' THEN 'LRR' END
         WHEN CLASSE <> 'Aves' THEN 'LRR'
         WHEN CLASSE = 'Aves' AND REGION <> 'Provence-Alpes-Côte-d''Azur' THEN 'LRR_N' END
  FROM reached JOIN statuses USING (ord) WHERE REGNE = 'Animalia'
  UNION ALL SELECT 'flora', REGION, ord,
    CASE WHEN LB_TYPE_STATUT = 'ZNIEFF Déterminantes' THEN 'ZNIEFF'
         WHEN by_dep AND LB_TYPE_STATUT = 'Protection départementale' THEN 'PD'
         WHEN own AND LB_TYPE_STATUT = 'Protection régionale' THEN 'PR'
         WHEN own AND LB_TYPE_STATUT = 'Liste rouge régionale' THEN 'LRR' END
  FROM reached JOIN statuses USING (ord) WHERE REGNE = 'Plantae'
), documents AS (
  SELECT CD_DOC, arg_min(FULL_CITATION, ord) AS FULL_CITATION FROM statuses GROUP BY CD_DOC
)
SELECT dataset, REGION, CD_REF, field, s.CD_DOC, any_value(d.FULL_CITATION) AS FULL_CITATION, count(*) AS lines
FROM cited JOIN statuses s USING (ord) JOIN documents d ON d.CD_DOC = s.CD_DOC
WHERE field IS NOT NULL
GROUP BY dataset, REGION, CD_REF, field, s.CD_DOC
