SELECT document, ano_eje, number, count(DISTINCT sec_ejec) AS unit_count, count(*) AS row_count,
       sum(monto_nacional)::DECIMAL(29, 2) AS amount
FROM (
    SELECT 'certificado' AS document, ano_eje, certificado AS number, sec_ejec, monto_nacional
    FROM staged_certificado_secuencia
    UNION ALL
    SELECT 'expediente', ano_eje, expediente, sec_ejec, monto_nacional FROM staged_expediente_secuencia
)
WHERE number IS NOT NULL AND sec_ejec IS NOT NULL
GROUP BY document, ano_eje, number
HAVING unit_count > 1
