SELECT * FROM staged_certificado_meta
UNION ALL
SELECT * FROM staged_certificado_meta WHERE ano_eje = '2023'
