-- One labelled fragment of protection codes per former region, department and plant taxon.
WITH pairs AS (
  SELECT t.anc_reg AS REGION, t.dep, s.ord, s.CD_REF, s.CODE_STATUT, s.RQ_STATUT
  FROM statuses s JOIN territories t ON t.dep = s.LB_ADM_TR
  WHERE s.REGNE = 'Plantae' AND s.LB_TYPE_STATUT = 'Protection départementale'
), fragments AS (
  SELECT REGION, dep, CD_REF,
    dep || ' : ' || string_agg(coalesce(CODE_STATUT, 'NA'), ' , ' ORDER BY ord) AS fragment,
    coalesce(string_agg(nullif(RQ_STATUT, ''), ', ' ORDER BY ord), '') AS fragment_det
  FROM pairs GROUP BY REGION, dep, CD_REF
)
SELECT REGION, dep, CD_REF, fragment, fragment_det FROM fragments
