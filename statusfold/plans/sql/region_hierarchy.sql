-- Former regions with the current region of their first line and their sorted distinct departments.
SELECT anc_reg AS REGION, arg_min(reg, ord) AS reg, list_sort(list(DISTINCT dep)) AS departments
FROM territories GROUP BY anc_reg
