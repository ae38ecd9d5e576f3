-- Taxa with regional statuses missing from the same kingdom's national checklist.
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
), fauna_list AS (
  WITH facts AS (
    SELECT * FROM statuses
    WHERE REGNE = 'Animalia'
      AND LB_TYPE_STATUT IN ('Liste rouge nationale', 'Directive Habitat', 'Directive Oiseaux', 'Protection nationale')
      AND LB_ADM_TR IN ('France métropolitaine', 'France')
  ), pn AS (
    SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS PN,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS PN_det
    FROM facts WHERE LB_TYPE_STATUT = 'Protection nationale' GROUP BY CD_REF
  ), lrn AS (
    SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRN,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS LRN_det
    FROM facts WHERE LB_TYPE_STATUT = 'Liste rouge nationale' AND CLASSE <> 'Aves' GROUP BY CD_REF
  ), dh_first AS (
    SELECT CD_REF, CODE_STATUT, min(ord) AS o FROM facts WHERE LB_TYPE_STATUT = 'Directive Habitat'
    GROUP BY CD_REF, CODE_STATUT
  ), dh AS (
    SELECT c.CD_REF, c.DH, r.DH_det FROM
      (SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY o) AS DH FROM dh_first GROUP BY CD_REF) c
    JOIN (SELECT CD_REF, coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS DH_det
          FROM facts WHERE LB_TYPE_STATUT = 'Directive Habitat' GROUP BY CD_REF) r
    ON c.CD_REF IS NOT DISTINCT FROM r.CD_REF
  ), do_first AS (
    SELECT CD_REF, CODE_STATUT, min(ord) AS o FROM facts WHERE LB_TYPE_STATUT = 'Directive Oiseaux'
    GROUP BY CD_REF, CODE_STATUT
  ), dos AS (
    SELECT c.CD_REF, c."DO", r.DO_det FROM
      (SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY o) AS "DO" FROM do_first GROUP BY CD_REF) c
    JOIN (SELECT CD_REF, coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS DO_det
          FROM facts WHERE LB_TYPE_STATUT = 'Directive Oiseaux' GROUP BY CD_REF) r
    ON c.CD_REF IS NOT DISTINCT FROM r.CD_REF
  ), birds AS (
    SELECT * FROM bird_redlists WHERE RANG <> 'POP'
  ), n AS (
    SELECT CD_REF, string_agg(coalesce(STATUT, 'NA'), ', ' ORDER BY ord) AS LRN_N,
           string_agg(coalesce(CRITERES, 'NA'), ', ' ORDER BY ord) AS LRN_N_det
    FROM birds WHERE season = 'N' GROUP BY CD_REF
  ), h AS (
    SELECT CD_REF, string_agg(coalesce(STATUT, 'NA'), ', ' ORDER BY ord) AS LRN_H,
           string_agg(coalesce(CRITERES, 'NA'), ', ' ORDER BY ord) AS LRN_H_det
    FROM birds WHERE season = 'H' GROUP BY CD_REF
  ), p AS (
    SELECT CD_REF, string_agg(coalesce(STATUT, 'NA'), ', ' ORDER BY ord) AS LRN_P,
           string_agg(coalesce(CRITERES, 'NA'), ', ' ORDER BY ord) AS LRN_P_det
    FROM birds WHERE season = 'P' GROUP BY CD_REF
  ), taxa_rows AS (
    SELECT ord, CD_REF, nullif(LB_NOM, '') AS LB_NOM, nullif(NOM_COMPLET, '') AS NOM_COMPLET,
           nullif(NOM_VERN, '') AS NOM_VERN, nullif(CLASSE, '') AS CLASSE, nullif(ORDRE, '') AS ORDRE,
           nullif(FAMILLE, '') AS FAMILLE, nullif(GROUP2_INPN, '') AS GROUP2_INPN, HABITAT
    FROM taxa
    WHERE REGNE = 'Animalia' AND CD_NOM = CD_REF AND RANG IN ('ES', 'SSES', 'VAR', 'SVAR', 'FO')
      AND FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
  ), grouped AS (
    SELECT *, CASE
        WHEN ORDRE = 'Orthoptera' THEN 'Orthoptères'
        WHEN CLASSE = 'Mammalia' AND ORDRE <> 'Chiroptera' AND HABITAT IN (3, 8) THEN 'Mammifères'
        WHEN ORDRE = 'Coleoptera' THEN 'Coléoptères'
        WHEN ORDRE = 'Odonata' THEN 'Odonates'
        WHEN CLASSE = 'Amphibia' THEN 'Amphibiens'
        WHEN CLASSE = 'Aves' THEN 'Avifaune'
        WHEN GROUP2_INPN = 'Reptiles' THEN 'Reptiles'
        WHEN ORDRE = 'Lepidoptera' THEN 'Lépidoptères'
        WHEN ORDRE = 'Chiroptera' THEN 'Chiroptères'
      END AS Groupe
    FROM taxa_rows
  )
  SELECT g.Groupe, g.CD_REF, g.LB_NOM, g.NOM_COMPLET, g.NOM_VERN, g.CLASSE, g.ORDRE, g.FAMILLE,
         nullif(pn.PN, '') AS PN, nullif(pn.PN_det, '') AS PN_det,
         nullif(lrn.LRN, '') AS LRN, nullif(lrn.LRN_det, '') AS LRN_det,
         nullif(n.LRN_N, '') AS LRN_N, nullif(n.LRN_N_det, '') AS LRN_N_det,
         nullif(h.LRN_H, '') AS LRN_H, nullif(h.LRN_H_det, '') AS LRN_H_det,
         nullif(p.LRN_P, '') AS LRN_P, nullif(p.LRN_P_det, '') AS LRN_P_det,
         nullif(dh.DH, '') AS DH, nullif(dh.DH_det, '') AS DH_det,
         nullif(dos."DO", '') AS "DO", nullif(dos.DO_det, '') AS DO_det
  FROM grouped g
  LEFT JOIN pn ON pn.CD_REF = g.CD_REF LEFT JOIN lrn ON lrn.CD_REF = g.CD_REF
  LEFT JOIN n ON n.CD_REF = g.CD_REF LEFT JOIN h ON h.CD_REF = g.CD_REF LEFT JOIN p ON p.CD_REF = g.CD_REF
  LEFT JOIN dh ON dh.CD_REF = g.CD_REF LEFT JOIN dos ON dos.CD_REF = g.CD_REF
  WHERE g.Groupe IS NOT NULL
), flora_list AS (
  WITH facts AS (
    SELECT * FROM statuses
    WHERE REGNE = 'Plantae'
      AND LB_TYPE_STATUT IN ('Liste rouge nationale', 'Directive Habitat', 'Protection nationale')
  ), pn AS (
    SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS PN,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS PN_det
    FROM facts WHERE LB_TYPE_STATUT = 'Protection nationale' GROUP BY CD_REF
  ), lrn AS (
    SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY ord) AS LRN,
           coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS LRN_det
    FROM facts WHERE LB_TYPE_STATUT = 'Liste rouge nationale' GROUP BY CD_REF
  ), dh_first AS (
    SELECT CD_REF, CODE_STATUT, min(ord) AS o FROM facts WHERE LB_TYPE_STATUT = 'Directive Habitat'
    GROUP BY CD_REF, CODE_STATUT
  ), dh AS (
    SELECT c.CD_REF, c.DH, r.DH_det FROM
      (SELECT CD_REF, string_agg(coalesce(CODE_STATUT, 'NA'), ', ' ORDER BY o) AS DH FROM dh_first GROUP BY CD_REF) c
    JOIN (SELECT CD_REF, coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS DH_det
          FROM facts WHERE LB_TYPE_STATUT = 'Directive Habitat' GROUP BY CD_REF) r
    ON c.CD_REF IS NOT DISTINCT FROM r.CD_REF
  )
  SELECT t.CD_REF, nullif(t.LB_NOM, '') AS LB_NOM, nullif(t.NOM_COMPLET, '') AS NOM_COMPLET,
         nullif(t.NOM_VERN, '') AS NOM_VERN, nullif(t.CLASSE, '') AS CLASSE, nullif(t.ORDRE, '') AS ORDRE,
         nullif(t.FAMILLE, '') AS FAMILLE,
         nullif(pn.PN, '') AS PN, nullif(pn.PN_det, '') AS PN_det,
         nullif(lrn.LRN, '') AS LRN, nullif(lrn.LRN_det, '') AS LRN_det,
         nullif(dh.DH, '') AS DH, nullif(dh.DH_det, '') AS DH_det
  FROM taxa t
  LEFT JOIN pn ON pn.CD_REF = t.CD_REF LEFT JOIN lrn ON lrn.CD_REF = t.CD_REF LEFT JOIN dh ON dh.CD_REF = t.CD_REF
  WHERE t.REGNE = 'Plantae' AND t.CD_NOM = t.CD_REF AND t.RANG IN ('FM', 'GN', 'ES', 'SSES', 'VAR', 'SVAR', 'FO')
    AND t.FR IN ('B', 'C', 'D', 'E', 'I', 'J', 'M', 'P', 'Q', 'S')
)
SELECT DISTINCT 'fauna' AS dataset, REGION, CD_REF FROM fauna_rows
WHERE CD_REF IS NOT NULL AND CD_REF NOT IN (SELECT CD_REF FROM fauna_list)
UNION ALL
SELECT DISTINCT 'flora', REGION, CD_REF FROM flora_rows
WHERE CD_REF IS NOT NULL AND CD_REF NOT IN (SELECT CD_REF FROM flora_list)
