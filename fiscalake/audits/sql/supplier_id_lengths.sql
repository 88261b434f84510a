SELECT ano_eje, length(ruc)::INT AS id_length, count(*) AS row_count, sum(monto_nacional)::DECIMAL(29, 2) AS amount
FROM staged_expediente_fase
GROUP BY ALL
