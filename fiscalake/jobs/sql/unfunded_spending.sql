WITH certified AS (
    SELECT ano_eje, sec_ejec, id_clasificador, sec_func, sum(coalesce(monto_nacional, 0))::DECIMAL(29, 2) AS certified
    FROM staged_certificado_meta l
    WHERE EXISTS (
        SELECT 1 FROM staged_certificado_secuencia m
        WHERE m.cod_doc IN ('086', '000') AND m.ano_eje = l.ano_eje AND m.sec_ejec = l.sec_ejec
          AND m.certificado = l.certificado AND m.secuencia = l.secuencia AND m.correlativo = l.correlativo
    )
    GROUP BY ALL
), accrued AS (
    SELECT ano_eje, sec_ejec, id_clasificador, sec_func, sum(coalesce(monto_nacional, 0))::DECIMAL(29, 2) AS accrued
    FROM staged_expediente_meta
    WHERE ciclo = 'G' AND fase = 'D'
    GROUP BY ALL
)
SELECT ano_eje, sec_ejec, id_clasificador, sec_func, if(certified IS NULL, 'uncertified', 'overspent') AS status,
       certified, accrued
FROM accrued LEFT JOIN certified USING (ano_eje, sec_ejec, id_clasificador, sec_func)
WHERE certified IS NULL OR certified < accrued
