SELECT ano_eje, year(fecha_mod)::INT AS changed_in, count(*) AS row_count, sum(monto_nacional)::DECIMAL(29, 2) AS amount
FROM staged_expediente_secuencia
WHERE ciclo = 'G' AND fase = 'D'
GROUP BY ALL
