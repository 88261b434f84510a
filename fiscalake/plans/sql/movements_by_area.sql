SELECT DISTINCT m.*, h.sec_area
FROM accrued_movements m
LEFT JOIN staged_expediente h USING (ano_eje, expediente)
