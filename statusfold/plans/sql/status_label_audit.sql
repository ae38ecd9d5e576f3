-- Status type labels with line counts, use by the checklists, and the used label they misspell.
WITH used(label) AS (VALUES ('Liste rouge nationale'), ('Directive Habitat'), ('Directive Oiseaux'), ('Protection nationale'), ('Liste rouge régionale'), ('Protection régionale'), ('Protection départementale'), ('ZNIEFF Déterminantes')),
counted AS (
  SELECT CD_TYPE_STATUT, LB_TYPE_STATUT, count(*) AS rows FROM statuses GROUP BY CD_TYPE_STATUT, LB_TYPE_STATUT
)
SELECT CD_TYPE_STATUT, LB_TYPE_STATUT, rows,
       coalesce(LB_TYPE_STATUT IN ('Liste rouge nationale', 'Directive Habitat', 'Directive Oiseaux', 'Protection nationale', 'Liste rouge régionale', 'Protection régionale', 'Protection départementale', 'ZNIEFF Déterminantes'), false) AS used,
       CASE WHEN NOT coalesce(LB_TYPE_STATUT IN ('Liste rouge nationale', 'Directive Habitat', 'Directive Oiseaux', 'Protection nationale', 'Liste rouge régionale', 'Protection régionale', 'Protection départementale', 'ZNIEFF Déterminantes'), false) THEN
         (SELECT u.label FROM used u WHERE lower(nfc_normalize(u.label)) = lower(nfc_normalize(c.LB_TYPE_STATUT)))
       END AS variant_of
FROM counted c
