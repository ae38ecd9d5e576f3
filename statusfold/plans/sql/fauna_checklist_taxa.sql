-- Accepted animal species to forms present in mainland France.
SELECT CD_REF, LB_NOM, NOM_COMPLET, NOM_VERN, CLASSE, ORDRE, FAMILLE, GROUP2_INPN, HABITAT
FROM taxa
WHERE REGNE = 'Animalia' AND CD_NOM = CD_REF
  AND RANG IN ('ES', 'SSES', 'VAR', 'SVAR', 'FO')
  AND FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
