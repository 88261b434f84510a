SELECT ano_eje, certificado FROM certifying_rows
UNION
SELECT ano_eje, certificado FROM certified_phases
