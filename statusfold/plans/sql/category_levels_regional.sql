-- Sorted distinct values of each text column of both regional tables, with 1-based levels.
WITH fauna_rows AS (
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
  ),
  scoped AS (
    SELECT l.REGION, r.reg, s.*
    FROM statuses s JOIN region_labels l ON s.LB_ADM_TR = l.label JOIN regions r ON r.REGION = l.REGION
    WHERE s.REGNE = 'Animalia'
  ),
  lrr_other AS (
    SELECT REGION, CD_REF,
           string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRR,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS LRR_det
    FROM scoped
    WHERE LB_TYPE_STATUT = 'Liste rouge régionale' AND CLASSE <> 'Aves' AND reg <> 'Auvergne-Rhône-Alpes'
    GROUP BY REGION, CD_REF
  ),
  lrr_aura AS (
    SELECT REGION, CD_REF,
           string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRR,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS LRR_det
    FROM scoped
    WHERE LB_TYPE_STATUT = 'Liste rouge régionale' AND reg = 'Auvergne-Rhône-Alpes'
      AND NOT coalesce(CLASSE IN ('Aves', 'Mammalia', 'Amphibia'), false) AND GROUP2_INPN <> 'Reptiles'
    GROUP BY REGION, CD_REF
    UNION ALL
    SELECT a.REGION, t.CD_REF, p.LRR, p.LRR_det
    FROM redlist_patch_aura p CROSS JOIN (SELECT REGION FROM regions WHERE reg = 'Auvergne-Rhône-Alpes') a
    LEFT JOIN taxa t ON t.CD_NOM = p.CD_NOM
  ),
  lrr AS (SELECT * FROM lrr_other UNION ALL SELECT * FROM lrr_aura),
  pr AS (
    SELECT REGION, CD_REF,
           string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS PR,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ' , ' ORDER BY ord), '') AS PR_det
    FROM scoped WHERE LB_TYPE_STATUT = 'Protection régionale'
    GROUP BY REGION, CD_REF
  ),
  birds AS (
    SELECT REGION, CD_REF,
           string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRR_N,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS LRR_N_det,
           CAST(NULL AS VARCHAR) AS LRR_H, CAST(NULL AS VARCHAR) AS LRR_H_det,
           CAST(NULL AS VARCHAR) AS LRR_P, CAST(NULL AS VARCHAR) AS LRR_P_det
    FROM scoped
    WHERE LB_TYPE_STATUT = 'Liste rouge régionale' AND CLASSE = 'Aves'
      AND REGION <> 'Provence-Alpes-Côte-d''Azur' AND reg <> 'Auvergne-Rhône-Alpes'
    GROUP BY REGION, CD_REF
    UNION ALL
    SELECT a.REGION, t.CD_REF, p.LRR_N, p.LRR_N_det, p.LRR_H, p.LRR_H_det, p.LRR_P, p.LRR_P_det
    FROM bird_patch_aura p
    CROSS JOIN (SELECT REGION FROM regions
                WHERE reg = 'Auvergne-Rhône-Alpes' AND REGION <> 'Provence-Alpes-Côte-d''Azur') a
    LEFT JOIN taxa t ON t.CD_NOM = p.CD_NOM
    UNION ALL
    SELECT a.REGION, t.CD_REF, k.LRR_N, k.LRR_N_det, k.LRR_H, k.LRR_H_det, k.LRR_P, k.LRR_P_det
    FROM (SELECT p.*, TRY_CAST(regexp_replace(p.CD_NOM, '^\s+|\s+$', '', 'g') AS DOUBLE) AS num
          FROM bird_patch_paca p) k
    CROSS JOIN (SELECT REGION FROM regions WHERE REGION = 'Provence-Alpes-Côte-d''Azur') a
    LEFT JOIN taxa t ON t.CD_NOM = CASE WHEN k.num = floor(k.num) THEN CAST(k.num AS BIGINT) END
  ),
  znieff_facts AS (
    SELECT l.REGION, s.ord, s.CD_REF, s.RQ_STATUT
    FROM statuses s JOIN all_labels l ON s.LB_ADM_TR = l.label
    WHERE s.REGNE = 'Animalia' AND s.LB_TYPE_STATUT = 'ZNIEFF Déterminantes'
  ),
  znieff_firsts AS (
    SELECT REGION, CD_REF, RQ_STATUT, min(ord) AS first_ord FROM znieff_facts
    WHERE RQ_STATUT IS NOT NULL AND RQ_STATUT <> '' GROUP BY REGION, CD_REF, RQ_STATUT
  ),
  znieff AS (
    SELECT g.REGION, g.CD_REF, 'Oui' AS ZNIEFF,
           coalesce((SELECT string_agg(f.RQ_STATUT, ' ; ' ORDER BY f.first_ord) FROM znieff_firsts f
                     WHERE f.REGION = g.REGION AND f.CD_REF IS NOT DISTINCT FROM g.CD_REF), '') AS ZNIEFF_det
    FROM (SELECT DISTINCT REGION, CD_REF FROM znieff_facts) g
  ),
  m1 AS (
    SELECT coalesce(a.REGION, b.REGION) AS REGION, coalesce(a.CD_REF, b.CD_REF) AS CD_REF,
           a.LRR, a.LRR_det, b.PR, b.PR_det
    FROM lrr a FULL OUTER JOIN pr b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
  ),
  m2 AS (
    SELECT coalesce(a.REGION, b.REGION) AS REGION, coalesce(a.CD_REF, b.CD_REF) AS CD_REF,
           a.LRR, a.LRR_det, a.PR, a.PR_det,
           b.LRR_N, b.LRR_N_det, b.LRR_H, b.LRR_H_det, b.LRR_P, b.LRR_P_det
    FROM m1 a FULL OUTER JOIN birds b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
  ),
  m3 AS (
    SELECT coalesce(a.REGION, b.REGION) AS REGION, coalesce(a.CD_REF, b.CD_REF) AS CD_REF,
           a.PR, a.PR_det, a.LRR, a.LRR_det, a.LRR_N, a.LRR_N_det, a.LRR_H, a.LRR_H_det,
           a.LRR_P, a.LRR_P_det, b.ZNIEFF, b.ZNIEFF_det
    FROM m2 a FULL OUTER JOIN znieff b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
  )
  SELECT REGION, CD_REF, nullif(PR, '') AS PR, nullif(PR_det, '') AS PR_det,
         nullif(LRR, '') AS LRR, nullif(LRR_det, '') AS LRR_det,
         nullif(LRR_N, '') AS LRR_N, nullif(LRR_N_det, '') AS LRR_N_det,
         nullif(LRR_H, '') AS LRR_H, nullif(LRR_H_det, '') AS LRR_H_det,
         nullif(LRR_P, '') AS LRR_P, nullif(LRR_P_det, '') AS LRR_P_det,
         nullif(ZNIEFF, '') AS ZNIEFF, nullif(ZNIEFF_det, '') AS ZNIEFF_det
  FROM m3
), flora_rows AS (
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
  ),
  scoped AS (
    SELECT l.REGION, s.*
    FROM statuses s JOIN region_labels l ON s.LB_ADM_TR = l.label
    WHERE s.REGNE = 'Plantae'
  ),
  pr AS (
    SELECT REGION, CD_REF,
           string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS PR,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS PR_det
    FROM scoped WHERE LB_TYPE_STATUT = 'Protection régionale' GROUP BY REGION, CD_REF
  ),
  lrr AS (
    SELECT REGION, CD_REF,
           string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRR,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS LRR_det
    FROM scoped WHERE LB_TYPE_STATUT = 'Liste rouge régionale' GROUP BY REGION, CD_REF
  ),
  pairs AS (
    SELECT t.anc_reg AS REGION, t.dep, s.ord, s.CD_REF, s.CODE_STATUT, s.RQ_STATUT
    FROM statuses s JOIN territories t ON t.dep = s.LB_ADM_TR
    WHERE s.REGNE = 'Plantae' AND s.LB_TYPE_STATUT = 'Protection départementale'
  ),
  fragments AS (
    SELECT REGION, dep, CD_REF,
      dep || ' : ' || string_agg(coalesce(CODE_STATUT, 'NA'), ' , ' ORDER BY ord) AS fragment,
      coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS fragment_det
    FROM pairs GROUP BY REGION, dep, CD_REF
  ),
  pd AS (
    SELECT REGION, CD_REF, string_agg(fragment, ', ' ORDER BY dep) AS PD,
      coalesce(string_agg(nullif(fragment_det, ''), ', ' ORDER BY dep), '') AS PD_det
    FROM fragments GROUP BY REGION, CD_REF
  ),
  znieff_facts AS (
    SELECT l.REGION, s.ord, s.CD_REF, s.RQ_STATUT
    FROM statuses s JOIN all_labels l ON s.LB_ADM_TR = l.label
    WHERE s.REGNE = 'Plantae' AND s.LB_TYPE_STATUT = 'ZNIEFF Déterminantes'
  ),
  znieff_firsts AS (
    SELECT REGION, CD_REF, RQ_STATUT, min(ord) AS first_ord FROM znieff_facts
    WHERE RQ_STATUT IS NOT NULL AND RQ_STATUT <> '' GROUP BY REGION, CD_REF, RQ_STATUT
  ),
  znieff AS (
    SELECT g.REGION, g.CD_REF, 'Oui' AS ZNIEFF,
           coalesce((SELECT string_agg(f.RQ_STATUT, ' ; ' ORDER BY f.first_ord) FROM znieff_firsts f
                     WHERE f.REGION = g.REGION AND f.CD_REF IS NOT DISTINCT FROM g.CD_REF), '') AS ZNIEFF_det
    FROM (SELECT DISTINCT REGION, CD_REF FROM znieff_facts) g
  ),
  m1 AS (
    SELECT coalesce(a.REGION, b.REGION) AS REGION, coalesce(a.CD_REF, b.CD_REF) AS CD_REF,
           a.PR, a.PR_det, b.LRR, b.LRR_det
    FROM pr a FULL OUTER JOIN lrr b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
  ),
  m2 AS (
    SELECT coalesce(a.REGION, b.REGION) AS REGION, coalesce(a.CD_REF, b.CD_REF) AS CD_REF,
           a.PR, a.PR_det, a.LRR, a.LRR_det, b.PD, b.PD_det
    FROM m1 a FULL OUTER JOIN pd b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
  ),
  m3 AS (
    SELECT coalesce(a.REGION, b.REGION) AS REGION, coalesce(a.CD_REF, b.CD_REF) AS CD_REF,
           a.PR, a.PR_det, a.LRR, a.LRR_det, a.PD, a.PD_det, b.ZNIEFF, b.ZNIEFF_det
    FROM m2 a FULL OUTER JOIN znieff b ON a.REGION = b.REGION AND a.CD_REF IS NOT DISTINCT FROM b.CD_REF
  )
  SELECT REGION, CD_REF, nullif(PR, '') AS PR, nullif(PR_det, '') AS PR_det,
         nullif(LRR, '') AS LRR, nullif(LRR_det, '') AS LRR_det,
         nullif(PD, '') AS PD, nullif(PD_det, '') AS PD_det,
         nullif(ZNIEFF, '') AS ZNIEFF, nullif(ZNIEFF_det, '') AS ZNIEFF_det
  FROM m3
), long AS (
  SELECT 'fauna' AS dataset, 'REGION' AS "column", "REGION" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'PR' AS "column", "PR" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'PR_det' AS "column", "PR_det" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'LRR' AS "column", "LRR" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'LRR_det' AS "column", "LRR_det" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'LRR_N' AS "column", "LRR_N" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'LRR_N_det' AS "column", "LRR_N_det" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'LRR_H' AS "column", "LRR_H" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'LRR_H_det' AS "column", "LRR_H_det" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'LRR_P' AS "column", "LRR_P" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'LRR_P_det' AS "column", "LRR_P_det" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'ZNIEFF' AS "column", "ZNIEFF" AS value FROM fauna_rows
  UNION ALL SELECT 'fauna' AS dataset, 'ZNIEFF_det' AS "column", "ZNIEFF_det" AS value FROM fauna_rows
  UNION ALL SELECT 'flora', 'REGION', "REGION" FROM flora_rows
  UNION ALL SELECT 'flora', 'PR', "PR" FROM flora_rows
  UNION ALL SELECT 'flora', 'PR_det', "PR_det" FROM flora_rows
  UNION ALL SELECT 'flora', 'LRR', "LRR" FROM flora_rows
  UNION ALL SELECT 'flora', 'LRR_det', "LRR_det" FROM flora_rows
  UNION ALL SELECT 'flora', 'PD', "PD" FROM flora_rows
  UNION ALL SELECT 'flora', 'PD_det', "PD_det" FROM flora_rows
  UNION ALL SELECT 'flora', 'ZNIEFF', "ZNIEFF" FROM flora_rows
  UNION ALL SELECT 'flora', 'ZNIEFF_det', "ZNIEFF_det" FROM flora_rows
)
SELECT dataset, "column", value,
       CAST(dense_rank() OVER (PARTITION BY dataset, "column" ORDER BY value) AS INTEGER) AS level
FROM (SELECT DISTINCT dataset, "column", value FROM long WHERE value IS NOT NULL)
