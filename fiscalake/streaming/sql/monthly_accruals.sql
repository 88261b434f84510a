SELECT sec_ejec, date_trunc('month', fecha_doc)::DATE AS month_start, count(*) AS movement_count,
       sum(monto_nacional)::DECIMAL(29, 2) AS accrued
FROM (
    SELECT DISTINCT ano_eje, sec_ejec, expediente, secuencia, correlativo, fecha_doc, monto_nacional
    FROM staged_expediente_secuencia
    WHERE ciclo = 'G' AND fase = 'D' AND fecha_doc IS NOT NULL
)
GROUP BY ALL
