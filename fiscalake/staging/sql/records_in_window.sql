SELECT *
FROM certificado
WHERE ano_eje IN ('2022', '2023', '2024')
