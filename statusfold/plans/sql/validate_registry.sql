-- Registry names whose accepted-name pointer is missing, dangling or not accepted itself.
SELECT CD_NOM, CD_REF, problem FROM (
  SELECT t.CD_NOM, t.CD_REF, CASE
      WHEN t.CD_REF IS NULL THEN 'no_accepted_id'
      WHEN r.CD_NOM IS NULL THEN 'unknown_accepted_id'
      WHEN r.CD_REF IS NULL OR r.CD_REF <> r.CD_NOM THEN 'accepted_not_accepted'
    END AS problem
  FROM taxa t LEFT JOIN taxa r ON r.CD_NOM = t.CD_REF
) WHERE problem IS NOT NULL
