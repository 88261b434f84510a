WITH suppliers AS (
    SELECT ano_eje, sec_ejec, ruc, coalesce(sum(monto_nacional), 0)::DECIMAL(29, 2) AS accrued,
           count(DISTINCT expediente) AS file_count
    FROM staged_expediente_fase
    WHERE ciclo = 'G' AND fase = 'D' AND sec_ejec IS NOT NULL AND ruc IS NOT NULL
    GROUP BY ALL
)
SELECT ano_eje, sec_ejec, (row_number() OVER (unit ORDER BY accrued DESC, ruc))::INT AS place, ruc, accrued,
       file_count, accrued::DOUBLE / nullif(sum(accrued) OVER unit, 0)::DOUBLE AS share
FROM suppliers
WINDOW unit AS (PARTITION BY ano_eje, sec_ejec)
QUALIFY place <= 10
