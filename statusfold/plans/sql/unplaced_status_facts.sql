-- Regional, departmental and determinance lines whose label names no known territory.
WITH labels AS (
  SELECT dep AS label FROM territories UNION SELECT anc_reg FROM territories UNION SELECT reg FROM territories
)
SELECT ord, LB_TYPE_STATUT, LB_ADM_TR FROM statuses
WHERE LB_TYPE_STATUT IN ('Liste rouge régionale', 'Protection régionale', 'Protection départementale', 'ZNIEFF Déterminantes')
  AND REGNE IN ('Animalia', 'Plantae')
  AND (LB_ADM_TR IS NULL OR LB_ADM_TR NOT IN (SELECT label FROM labels))
