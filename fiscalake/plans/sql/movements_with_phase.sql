SELECT *
FROM accrued_movements
JOIN certified_phases USING (ano_eje, expediente, secuencia)
