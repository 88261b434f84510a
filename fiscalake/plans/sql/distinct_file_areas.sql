SELECT DISTINCT ano_eje, expediente, sec_area
FROM staged_expediente
