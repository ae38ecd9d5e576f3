-- Display group of each fauna checklist taxon, '' read as NULL, first matching rule.
WITH rows AS (
  SELECT CD_REF, nullif(CLASSE, '') AS CLASSE, nullif(ORDRE, '') AS ORDRE,
         nullif(GROUP2_INPN, '') AS GROUP2_INPN, HABITAT
  FROM taxa
  WHERE REGNE = 'Animalia' AND CD_NOM = CD_REF AND RANG IN ('ES', 'SSES', 'VAR', 'SVAR', 'FO')
    AND FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
)
SELECT CD_REF, CASE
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
FROM rows
