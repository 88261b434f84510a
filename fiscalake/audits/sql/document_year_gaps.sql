SELECT ano_eje, year(fecha_doc) - ano_eje::DOUBLE AS years_after, count(*) AS row_count,
       sum(monto_nacional)::DECIMAL(29, 2) AS amount
FROM staged_expediente_secuencia
GROUP BY ALL
