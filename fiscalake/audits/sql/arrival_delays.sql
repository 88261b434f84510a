SELECT *, sum(row_count) OVER (PARTITION BY ano_eje ORDER BY months_late) / sum(row_count) OVER (PARTITION BY ano_eje)
          AS share_arrived
FROM (
    SELECT ano_eje, greatest(date_diff('month', fecha_doc, fecha_bd_oracle), 0)::INT AS months_late,
           count(*) AS row_count, sum(monto_nacional)::DECIMAL(29, 2) AS amount
    FROM staged_expediente_secuencia
    WHERE fecha_doc IS NOT NULL AND fecha_bd_oracle IS NOT NULL
    GROUP BY ALL
)
