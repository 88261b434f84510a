WITH files AS (
    SELECT ano_eje, sec_ejec, expediente,
           (min(fecha_doc) FILTER (fase = 'P') - min(fecha_doc) FILTER (fase = 'D'))::INT AS lead_days
    FROM staged_expediente_secuencia
    WHERE ciclo = 'G' AND sec_ejec IS NOT NULL AND expediente IS NOT NULL
    GROUP BY ALL
)
SELECT ano_eje, sec_ejec, count(*) AS file_count, sum(lead_days)::DOUBLE / count(*) AS mean_days,
       list_sort(list(lead_days))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(lead_days))[(9 * count(*) + 9) // 10] AS p90_days, max(lead_days) AS max_days
FROM files
WHERE lead_days >= 0
GROUP BY ALL
