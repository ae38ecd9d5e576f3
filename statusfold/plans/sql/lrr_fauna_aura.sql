-- AURA former regions: registry red-list facts outside the re-assessed scope, plus every newer-list line.
WITH regions AS (
  SELECT anc_reg AS REGION, arg_min(reg, ord) AS reg FROM territories GROUP BY anc_reg
), region_labels AS (
  SELECT DISTINCT REGION, label FROM (
    SELECT REGION, REGION AS label FROM regions UNION ALL SELECT REGION, reg AS label FROM regions
  )
), all_labels AS (
  SELECT DISTINCT REGION, label FROM (
    SELECT REGION, label FROM region_labels
    UNION ALL SELECT anc_reg AS REGION, dep AS label FROM territories
  )
), aura AS (
  SELECT REGION FROM regions WHERE reg = 'Auvergne-Rhône-Alpes'
), facts AS (
  SELECT l.REGION, s.ord, s.CD_REF, s.CODE_STATUT, s.RQ_STATUT
  FROM statuses s JOIN region_labels l ON s.LB_ADM_TR = l.label
  WHERE l.REGION IN (SELECT REGION FROM aura)
    AND s.REGNE = 'Animalia' AND s.LB_TYPE_STATUT = 'Liste rouge régionale'
    AND NOT coalesce(s.CLASSE IN ('Aves', 'Mammalia', 'Amphibia'), false)
    AND s.GROUP2_INPN <> 'Reptiles'
)
SELECT REGION, CD_REF,
       string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRR,
       coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS LRR_det
FROM facts GROUP BY REGION, CD_REF
UNION ALL
SELECT a.REGION, t.CD_REF, p.LRR, p.LRR_det
FROM redlist_patch_aura p CROSS JOIN aura a LEFT JOIN taxa t ON t.CD_NOM = p.CD_NOM
