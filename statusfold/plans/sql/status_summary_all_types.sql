-- The whole status table per (taxon, type, territory): ordered and distinct codes and remarks.
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY CD_REF, LB_TYPE_STATUT, LB_ADM_TR, CODE_STATUT ORDER BY ord) AS code_rank,
    row_number() OVER (PARTITION BY CD_REF, LB_TYPE_STATUT, LB_ADM_TR, nullif(RQ_STATUT, '') ORDER BY ord) AS remark_rank
  FROM statuses
)
SELECT CD_REF, LB_TYPE_STATUT, LB_ADM_TR,
  string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS codes,
  string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) FILTER (WHERE code_rank = 1) AS distinct_codes,
  coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS remarks,
  coalesce(string_agg(nullif(RQ_STATUT, ''), ' ; ' ORDER BY ord) FILTER (WHERE remark_rank = 1), '') AS distinct_remarks,
  count(*) AS lines
FROM ranked GROUP BY CD_REF, LB_TYPE_STATUT, LB_ADM_TR
