WITH files AS (
    SELECT ano_eje, sec_ejec, expediente, sum(monto_nacional)::DECIMAL(29, 2) AS accrued
    FROM staged_expediente_secuencia
    WHERE ciclo = 'G' AND fase = 'D' AND sec_ejec IS NOT NULL AND expediente IS NOT NULL
    GROUP BY ALL
    HAVING accrued > 0
), laid_out AS (
    SELECT *, (sum(accrued) OVER (PARTITION BY ano_eje ORDER BY sec_ejec, expediente))::DECIMAL(29, 2) AS running_total
    FROM files
)
SELECT *, (
    floor(running_total + 37500)::HUGEINT // 50000 - floor(running_total - accrued + 37500)::HUGEINT // 50000
)::BIGINT AS hits
FROM laid_out
WHERE hits > 0
