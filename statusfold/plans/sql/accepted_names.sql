-- Registry rows whose accepted id is their own id.
SELECT CD_REF, REGNE, RANG, LB_NOM FROM taxa WHERE CD_REF = CD_NOM
