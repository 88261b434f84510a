SELECT y.ano_eje, count(m.ano_eje) AS row_count, sum(monto_nacional)::DECIMAL(29, 2) AS amount,
       min(fecha_doc) AS first_date, max(fecha_doc) AS last_date
FROM (VALUES ('2022'), ('2023'), ('2024')) y (ano_eje)
LEFT JOIN staged_expediente_secuencia m ON m.ano_eje = y.ano_eje
GROUP BY ALL
