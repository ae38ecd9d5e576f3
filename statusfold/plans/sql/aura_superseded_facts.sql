-- Registry red-list lines of AURA former regions that the newer AURA list replaces.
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
)
SELECT l.REGION, s.ord, s.CD_REF, s.CLASSE, s.GROUP2_INPN
FROM statuses s JOIN region_labels l ON s.LB_ADM_TR = l.label JOIN regions r ON r.REGION = l.REGION
WHERE r.reg = 'Auvergne-Rhône-Alpes' AND s.REGNE = 'Animalia' AND s.LB_TYPE_STATUT = 'Liste rouge régionale'
  AND (s.CLASSE IN ('Aves', 'Mammalia', 'Amphibia') OR s.GROUP2_INPN IS NULL OR s.GROUP2_INPN = 'Reptiles')
