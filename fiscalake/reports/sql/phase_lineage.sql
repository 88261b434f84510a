WITH RECURSIVE phases AS (
    SELECT p.ano_eje, p.sec_ejec, p.expediente, p.secuencia, min(earlier.secuencia) AS predecessor
    FROM staged_expediente_fase p
    LEFT JOIN staged_expediente_fase earlier ON earlier.ano_eje = p.ano_eje AND earlier.sec_ejec = p.sec_ejec
        AND earlier.expediente = p.expediente AND earlier.secuencia = p.secuencia_anterior
        AND earlier.secuencia <> p.secuencia
    WHERE p.sec_ejec || p.expediente || p.secuencia IS NOT NULL
    GROUP BY ALL
), traced AS (
    SELECT ano_eje, sec_ejec, expediente, secuencia, secuencia AS root_secuencia, 0 AS depth
    FROM phases
    WHERE predecessor IS NULL
    UNION ALL
    SELECT p.ano_eje, p.sec_ejec, p.expediente, p.secuencia, t.root_secuencia, t.depth + 1
    FROM traced t
    JOIN phases p ON p.ano_eje = t.ano_eje AND p.sec_ejec = t.sec_ejec AND p.expediente = t.expediente
        AND p.predecessor = t.secuencia
)
SELECT ano_eje, sec_ejec, expediente, secuencia, root_secuencia, depth
FROM phases
LEFT JOIN traced USING (ano_eje, sec_ejec, expediente, secuencia)
