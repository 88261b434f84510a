SELECT ano_eje, trim(fuente_financ, ' ') AS source_code, source_code <> fuente_financ AS padded,
       count(*) AS row_count, sum(monto_nacional)::DECIMAL(29, 2) AS amount
FROM staged_expediente_fase
GROUP BY ALL
