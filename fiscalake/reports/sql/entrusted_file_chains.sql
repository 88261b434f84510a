WITH RECURSIVE files AS (
    SELECT f.ano_eje, f.expediente, min(other.expediente) AS giver
    FROM staged_expediente f
    LEFT JOIN staged_expediente other ON other.ano_eje = f.ano_eje AND other.expediente = f.expediente_encargante
        AND other.expediente <> f.expediente
    WHERE f.expediente IS NOT NULL
    GROUP BY ALL
), traced AS (
    SELECT ano_eje, expediente, expediente AS origin, 0 AS depth FROM files WHERE giver IS NULL
    UNION ALL
    SELECT f.ano_eje, f.expediente, t.origin, t.depth + 1
    FROM traced t
    JOIN files f ON f.ano_eje = t.ano_eje AND f.giver = t.expediente
)
SELECT ano_eje, expediente, origin, depth, origin IS NULL AS in_loop
FROM files
LEFT JOIN traced USING (ano_eje, expediente)
WHERE giver IS NOT NULL
