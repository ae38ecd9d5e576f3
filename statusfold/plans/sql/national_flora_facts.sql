-- National plant status lines of the three checklist families, any territory.
SELECT ord, CD_REF, LB_TYPE_STATUT, LB_ADM_TR, CODE_STATUT, RQ_STATUT
FROM statuses
WHERE REGNE = 'Plantae'
  AND LB_TYPE_STATUT IN ('Liste rouge nationale', 'Directive Habitat', 'Protection nationale')
