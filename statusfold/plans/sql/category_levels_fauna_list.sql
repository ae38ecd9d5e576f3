-- Sorted distinct values of each coded fauna checklist column, with 1-based levels.
WITH listed AS (
  WITH facts AS (
    SELECT * FROM statuses
    WHERE REGNE = 'Animalia'
      AND LB_TYPE_STATUT IN ('Liste rouge nationale', 'Directive Habitat', 'Directive Oiseaux', 'Protection nationale')
      AND LB_ADM_TR IN ('France métropolitaine', 'France')
  ), pn AS (
    SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS PN,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS PN_det
    FROM facts WHERE LB_TYPE_STATUT = 'Protection nationale' GROUP BY CD_REF
  ), lrn AS (
    SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRN,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS LRN_det
    FROM facts WHERE LB_TYPE_STATUT = 'Liste rouge nationale' AND CLASSE <> 'Aves' GROUP BY CD_REF
  ), dh_first AS (
    SELECT CD_REF, CODE_STATUT, min(ord) AS o FROM facts WHERE LB_TYPE_STATUT = 'Directive Habitat'
    GROUP BY CD_REF, CODE_STATUT
  ), dh AS (
    SELECT c.CD_REF, c.DH, r.DH_det FROM
      (SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY o) AS DH FROM dh_first GROUP BY CD_REF) c
    JOIN (SELECT CD_REF, coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS DH_det
          FROM facts WHERE LB_TYPE_STATUT = 'Directive Habitat' GROUP BY CD_REF) r
    ON c.CD_REF IS NOT DISTINCT FROM r.CD_REF
  ), do_first AS (
    SELECT CD_REF, CODE_STATUT, min(ord) AS o FROM facts WHERE LB_TYPE_STATUT = 'Directive Oiseaux'
    GROUP BY CD_REF, CODE_STATUT
  ), dos AS (
    SELECT c.CD_REF, c."DO", r.DO_det FROM
      (SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY o) AS "DO" FROM do_first GROUP BY CD_REF) c
    JOIN (SELECT CD_REF, coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS DO_det
          FROM facts WHERE LB_TYPE_STATUT = 'Directive Oiseaux' GROUP BY CD_REF) r
    ON c.CD_REF IS NOT DISTINCT FROM r.CD_REF
  ), birds AS (
    SELECT * FROM bird_redlists WHERE RANG <> 'POP'
  ), n AS (
    SELECT CD_REF, string_agg(coalesce(STATUT, 'NA'), ', ' ORDER BY ord) AS LRN_N,
           string_agg(coalesce(CRITERES, 'NA'), ', ' ORDER BY ord) AS LRN_N_det
    FROM birds WHERE season = 'N' GROUP BY CD_REF
  ), h AS (
    SELECT CD_REF, string_agg(coalesce(STATUT, 'NA'), ', ' ORDER BY ord) AS LRN_H,
           string_agg(coalesce(CRITERES, 'NA'), ', ' ORDER BY ord) AS LRN_H_det
    FROM birds WHERE season = 'H' GROUP BY CD_REF
  ), p AS (
    SELECT CD_REF, string_agg(coalesce(STATUT, 'NA'), ', ' ORDER BY ord) AS LRN_P,
           string_agg(coalesce(CRITERES, 'NA'), ', ' ORDER BY ord) AS LRN_P_det
    FROM birds WHERE season = 'P' GROUP BY CD_REF
  ), taxa_rows AS (
    SELECT ord, CD_REF, nullif(LB_NOM, '') AS LB_NOM, nullif(NOM_COMPLET, '') AS NOM_COMPLET,
           nullif(NOM_VERN, '') AS NOM_VERN, nullif(CLASSE, '') AS CLASSE, nullif(ORDRE, '') AS ORDRE,
           nullif(FAMILLE, '') AS FAMILLE, nullif(GROUP2_INPN, '') AS GROUP2_INPN, HABITAT
    FROM taxa
    WHERE REGNE = 'Animalia' AND CD_NOM = CD_REF AND RANG IN ('ES', 'SSES', 'VAR', 'SVAR', 'FO')
      AND FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
  ), grouped AS (
    SELECT *, CASE
        WHEN ORDRE = 'Orthoptera' THEN 'Orthoptères'
        WHEN CLASSE = 'Mammalia' AND ORDRE <> 'Chiroptera' AND HABITAT IN (3, 8) THEN 'Mammifères'
        WHEN ORDRE = 'Coleoptera' THEN 'Coléoptères'
        WHEN ORDRE = 'Odonata' THEN 'Odonates'
        WHEN CLASSE = 'Amphibia' THEN 'Amphibiens'
        WHEN CLASSE = 'Aves' THEN 'Avifaune'
        WHEN GROUP2_INPN = 'Reptiles' THEN 'Reptiles'
        WHEN ORDRE = 'Lepidoptera' THEN 'Lépidoptères'
        WHEN ORDRE = 'Chiroptera' THEN 'Chiroptères'
      END AS Groupe
    FROM taxa_rows
  )
  SELECT g.Groupe, g.CD_REF, g.LB_NOM, g.NOM_COMPLET, g.NOM_VERN, g.CLASSE, g.ORDRE, g.FAMILLE,
         nullif(pn.PN, '') AS PN, nullif(pn.PN_det, '') AS PN_det,
         nullif(lrn.LRN, '') AS LRN, nullif(lrn.LRN_det, '') AS LRN_det,
         nullif(n.LRN_N, '') AS LRN_N, nullif(n.LRN_N_det, '') AS LRN_N_det,
         nullif(h.LRN_H, '') AS LRN_H, nullif(h.LRN_H_det, '') AS LRN_H_det,
         nullif(p.LRN_P, '') AS LRN_P, nullif(p.LRN_P_det, '') AS LRN_P_det,
         nullif(dh.DH, '') AS DH, nullif(dh.DH_det, '') AS DH_det,
         nullif(dos."DO", '') AS "DO", nullif(dos.DO_det, '') AS DO_det
  FROM grouped g
  LEFT JOIN pn ON pn.CD_REF = g.CD_REF LEFT JOIN lrn ON lrn.CD_REF = g.CD_REF
  LEFT JOIN n ON n.CD_REF = g.CD_REF LEFT JOIN h ON h.CD_REF = g.CD_REF LEFT JOIN p ON p.CD_REF = g.CD_REF
  LEFT JOIN dh ON dh.CD_REF = g.CD_REF LEFT JOIN dos ON dos.CD_REF = g.CD_REF
  WHERE g.Groupe IS NOT NULL
), long AS (
  SELECT 'Groupe' AS "column", "Groupe" AS value FROM listed
  UNION ALL SELECT 'CLASSE' AS "column", "CLASSE" AS value FROM listed
  UNION ALL SELECT 'ORDRE' AS "column", "ORDRE" AS value FROM listed
  UNION ALL SELECT 'FAMILLE' AS "column", "FAMILLE" AS value FROM listed
  UNION ALL SELECT 'PN' AS "column", "PN" AS value FROM listed
  UNION ALL SELECT 'PN_det' AS "column", "PN_det" AS value FROM listed
  UNION ALL SELECT 'DH' AS "column", "DH" AS value FROM listed
  UNION ALL SELECT 'DH_det' AS "column", "DH_det" AS value FROM listed
  UNION ALL SELECT 'DO' AS "column", "DO" AS value FROM listed
  UNION ALL SELECT 'DO_det' AS "column", "DO_det" AS value FROM listed
  UNION ALL SELECT 'LRN' AS "column", "LRN" AS value FROM listed
  UNION ALL SELECT 'LRN_det' AS "column", "LRN_det" AS value FROM listed
  UNION ALL SELECT 'LRN_N' AS "column", "LRN_N" AS value FROM listed
  UNION ALL SELECT 'LRN_N_det' AS "column", "LRN_N_det" AS value FROM listed
  UNION ALL SELECT 'LRN_H' AS "column", "LRN_H" AS value FROM listed
  UNION ALL SELECT 'LRN_H_det' AS "column", "LRN_H_det" AS value FROM listed
  UNION ALL SELECT 'LRN_P' AS "column", "LRN_P" AS value FROM listed
  UNION ALL SELECT 'LRN_P_det' AS "column", "LRN_P_det" AS value FROM listed
)
SELECT "column", value, CAST(dense_rank() OVER (PARTITION BY "column" ORDER BY value) AS INTEGER) AS level
FROM (SELECT DISTINCT "column", value FROM long WHERE value IS NOT NULL)
