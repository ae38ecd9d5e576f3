-- Departmental plant protections paired with every territory line of their department.
SELECT s.ord, s.CD_REF, s.LB_ADM_TR, t.anc_reg, t.reg
FROM statuses s LEFT JOIN territories t ON t.dep = s.LB_ADM_TR
WHERE s.REGNE = 'Plantae' AND s.LB_TYPE_STATUT = 'Protection départementale'
