-- Status lines that cannot be attached to an accepted registry taxon, first problem only.
SELECT ord, CD_NOM, CD_REF, problem FROM (
  SELECT s.ord, s.CD_NOM, s.CD_REF, CASE
      WHEN s.CD_REF IS NULL THEN 'no_taxon'
      WHEN t.CD_NOM IS NULL THEN 'unknown_taxon'
      WHEN t.CD_REF IS NULL OR t.CD_REF <> t.CD_NOM THEN 'not_accepted'
    END AS problem
  FROM statuses s LEFT JOIN taxa t ON t.CD_NOM = s.CD_REF
) WHERE problem IS NOT NULL
