WITH files AS (
    SELECT ano_eje, sec_ejec, expediente, DATE '2024-12-31' - min(fecha_doc) FILTER (fase = 'D') AS age,
           sum(CASE fase WHEN 'D' THEN monto_nacional WHEN 'P' THEN -monto_nacional END) AS owed
    FROM staged_expediente_secuencia
    WHERE ciclo = 'G' AND sec_ejec IS NOT NULL AND expediente IS NOT NULL AND fecha_doc <= DATE '2024-12-31'
    GROUP BY ALL
)
SELECT sec_ejec,
       CASE WHEN age > 365 THEN '366+' WHEN age > 90 THEN '91-365' WHEN age > 30 THEN '31-90' ELSE '0-30' END
           AS age_band,
       count(*) AS file_count, sum(owed)::DECIMAL(29, 2) AS unpaid
FROM files
WHERE age IS NOT NULL AND owed > 0
GROUP BY ALL
