-- National animal status lines of the four checklist families, mainland France or France.
SELECT ord, CD_REF, LB_TYPE_STATUT, LB_ADM_TR, CODE_STATUT, RQ_STATUT
FROM statuses
WHERE REGNE = 'Animalia'
  AND LB_TYPE_STATUT IN ('Liste rouge nationale', 'Directive Habitat', 'Directive Oiseaux', 'Protection nationale')
  AND LB_ADM_TR IN ('France métropolitaine', 'France')
