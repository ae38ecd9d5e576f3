-- Codes of each patch list and of the registry lines it replaces, per accepted taxon.
WITH cited AS (
  SELECT 'redlist_patch_aura' AS patch, CD_NOM, unnest([LRR]) AS code FROM redlist_patch_aura
  UNION ALL SELECT 'bird_patch_aura', CD_NOM, unnest([LRR_N, LRR_H, LRR_P]) FROM bird_patch_aura
  UNION ALL SELECT 'bird_patch_paca', CASE WHEN num = floor(num) THEN CAST(num AS BIGINT) END, unnest([LRR_N, LRR_H, LRR_P])
  FROM (SELECT *, TRY_CAST(regexp_replace(CD_NOM, '^\s+|\s+$', '', 'g') AS DOUBLE) AS num FROM bird_patch_paca)
), regions AS (
  SELECT anc_reg, arg_min(reg, ord) AS reg FROM territories GROUP BY anc_reg
), local AS (
  SELECT DISTINCT s.*, anc_reg, reg FROM statuses s JOIN regions ON LB_ADM_TR IN (anc_reg, reg)
  WHERE REGNE = 'Animalia' AND LB_TYPE_STATUT = 'Liste rouge régionale'
), lines AS (
  SELECT patch, t.CD_REF, code, true AS patched FROM cited JOIN taxa t USING (CD_NOM)
  UNION ALL SELECT 'bird_redlists', CD_REF, STATUT, true FROM bird_redlists WHERE RANG <> 'POP'
  UNION ALL SELECT 'redlist_patch_aura', CD_REF, CODE_STATUT, false FROM local
  WHERE reg = 'Auvergne-Rhône-Alpes' AND (CLASSE IN ('Aves', 'Mammalia', 'Amphibia') OR GROUP2_INPN IS NULL OR GROUP2_INPN = 'Reptiles')
  UNION ALL SELECT 'bird_patch_paca', CD_REF, CODE_STATUT, false FROM local
  WHERE CLASSE = 'Aves' AND anc_reg = 'Provence-Alpes-Côte-d''Azur'
  UNION ALL SELECT 'bird_patch_aura', CD_REF, CODE_STATUT, false FROM local
  WHERE CLASSE = 'Aves' AND reg = 'Auvergne-Rhône-Alpes' AND anc_reg <> 'Provence-Alpes-Côte-d''Azur'
  UNION ALL SELECT 'bird_redlists', CD_REF, CODE_STATUT, false FROM statuses
  WHERE REGNE = 'Animalia' AND CLASSE = 'Aves' AND LB_TYPE_STATUT = 'Liste rouge nationale' AND LB_ADM_TR IN ('France métropolitaine', 'France')
), clean AS (
  SELECT patch, CD_REF, patched, nullif(trim(code), '') AS code FROM lines WHERE CD_REF IS NOT NULL
), sides AS (
  SELECT patch, CD_REF, bool_or(patched) AS in_patch, bool_or(NOT patched) AS in_registry,
    string_agg(DISTINCT code, ', ' ORDER BY code) FILTER (patched) AS patch_codes,
    string_agg(DISTINCT code, ', ' ORDER BY code) FILTER (NOT patched) AS registry_codes
  FROM clean GROUP BY patch, CD_REF
)
SELECT patch, CD_REF, patch_codes, registry_codes,
  CASE WHEN NOT in_registry THEN 'patch_only' WHEN NOT in_patch THEN 'registry_only'
       WHEN patch_codes IS NOT DISTINCT FROM registry_codes THEN 'same' ELSE 'different' END AS outcome
FROM sides
