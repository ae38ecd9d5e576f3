-- National flora checklist: accepted plant taxa of mainland France with their national families,
-- '' turned into NULL.
WITH facts AS (
  SELECT * FROM statuses
  WHERE REGNE = 'Plantae'
    AND LB_TYPE_STATUT IN ('Liste rouge nationale', 'Directive Habitat', 'Protection nationale')
), pn AS (
  SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS PN,
         coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS PN_det
  FROM facts WHERE LB_TYPE_STATUT = 'Protection nationale' GROUP BY CD_REF
), lrn AS (
  SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRN,
         coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS LRN_det
  FROM facts WHERE LB_TYPE_STATUT = 'Liste rouge nationale' GROUP BY CD_REF
), dh_first AS (
  SELECT CD_REF, CODE_STATUT, min(ord) AS o FROM facts WHERE LB_TYPE_STATUT = 'Directive Habitat'
  GROUP BY CD_REF, CODE_STATUT
), dh AS (
  SELECT c.CD_REF, c.DH, r.DH_det FROM
    (SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY o) AS DH FROM dh_first GROUP BY CD_REF) c
  JOIN (SELECT CD_REF, coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS DH_det
        FROM facts WHERE LB_TYPE_STATUT = 'Directive Habitat' GROUP BY CD_REF) r
  ON c.CD_REF IS NOT DISTINCT FROM r.CD_REF
)
SELECT t.CD_REF, nullif(t.LB_NOM, '') AS LB_NOM, nullif(t.NOM_COMPLET, '') AS NOM_COMPLET,
       nullif(t.NOM_VERN, '') AS NOM_VERN, nullif(t.CLASSE, '') AS CLASSE, nullif(t.ORDRE, '') AS ORDRE,
       nullif(t.FAMILLE, '') AS FAMILLE,
       nullif(pn.PN, '') AS PN, nullif(pn.PN_det, '') AS PN_det,
       nullif(lrn.LRN, '') AS LRN, nullif(lrn.LRN_det, '') AS LRN_det,
       nullif(dh.DH, '') AS DH, nullif(dh.DH_det, '') AS DH_det
FROM taxa t
LEFT JOIN pn ON pn.CD_REF = t.CD_REF LEFT JOIN lrn ON lrn.CD_REF = t.CD_REF LEFT JOIN dh ON dh.CD_REF = t.CD_REF
WHERE t.REGNE = 'Plantae' AND t.CD_NOM = t.CD_REF AND t.RANG IN ('FM', 'GN', 'ES', 'SSES', 'VAR', 'SVAR', 'FO')
  AND t.FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
