WITH movements AS (
    SELECT ano_eje, sec_ejec, expediente, ciclo, fase, secuencia, correlativo,
           sum(coalesce(monto_nacional, 0))::DECIMAL(29, 2) AS movement_amount
    FROM staged_expediente_secuencia
    GROUP BY ALL
), lines AS (
    SELECT ano_eje, sec_ejec, expediente, ciclo, fase, secuencia, correlativo,
           sum(coalesce(monto_nacional, 0))::DECIMAL(29, 2) AS line_amount
    FROM staged_expediente_meta
    GROUP BY ALL
)
SELECT ano_eje, sec_ejec, expediente, ciclo, fase, secuencia, correlativo,
       CASE WHEN line_amount IS NULL THEN 'no_lines' WHEN movement_amount IS NULL THEN 'no_movement' ELSE 'differs' END
           AS status,
       movement_amount, line_amount,
       (coalesce(movement_amount, 0) - coalesce(line_amount, 0))::DECIMAL(29, 2) AS difference
FROM movements
FULL JOIN lines USING (ano_eje, sec_ejec, expediente, ciclo, fase, secuencia, correlativo)
WHERE movement_amount IS DISTINCT FROM line_amount
  AND sec_ejec || expediente || ciclo || fase || secuencia || correlativo IS NOT NULL
