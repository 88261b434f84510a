WITH files AS (
    SELECT ano_eje, sec_ejec, expediente, list(DISTINCT fase) AS phases,
           sum(monto_nacional) FILTER (fase = 'C') AS c, sum(monto_nacional) FILTER (fase = 'D') AS d,
           sum(monto_nacional) FILTER (fase = 'G') AS g, sum(monto_nacional) FILTER (fase = 'P') AS p
    FROM staged_expediente_secuencia
    WHERE ciclo = 'G' AND fase IN ('C', 'D', 'G', 'P') AND sec_ejec IS NOT NULL AND expediente IS NOT NULL
    GROUP BY ALL
)
SELECT ano_eje, sec_ejec,
       coalesce(sum(c), 0)::DECIMAL(29, 2) AS committed, coalesce(sum(d), 0)::DECIMAL(29, 2) AS accrued,
       coalesce(sum(g), 0)::DECIMAL(29, 2) AS ordered, coalesce(sum(p), 0)::DECIMAL(29, 2) AS paid,
       count(*) FILTER (list_has_all(phases, ['C'])) AS files_committed,
       count(*) FILTER (list_has_all(phases, ['C', 'D'])) AS files_accrued,
       count(*) FILTER (list_has_all(phases, ['C', 'D', 'G'])) AS files_ordered,
       count(*) FILTER (list_has_all(phases, ['C', 'D', 'G', 'P'])) AS files_paid
FROM files
GROUP BY ALL
