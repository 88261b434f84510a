SELECT ano_eje, upper(glosa) AS description, count(*) AS row_count, sum(monto_nacional)::DECIMAL(29, 2) AS amount
FROM staged_certificado_fase
WHERE glosa IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
