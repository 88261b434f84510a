WITH keyed (table_name, key, content) AS (
    SELECT 'certificado', [ano_eje, sec_ejec, certificado], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM staged_certificado
    UNION ALL
    SELECT 'certificado_fase', [ano_eje, sec_ejec, certificado, secuencia], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM staged_certificado_fase
    UNION ALL
    SELECT 'certificado_secuencia', [ano_eje, sec_ejec, certificado, secuencia, correlativo],
           [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM staged_certificado_secuencia
    UNION ALL
    SELECT 'certificado_meta', [ano_eje, sec_ejec, certificado, secuencia, correlativo, id_clasificador, sec_func],
           [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM staged_certificado_meta
    UNION ALL
    SELECT 'expediente', [ano_eje, sec_ejec, expediente], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM staged_expediente
    UNION ALL
    SELECT 'expediente_fase', [ano_eje, sec_ejec, expediente, ciclo, fase, secuencia], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM staged_expediente_fase
    UNION ALL
    SELECT 'expediente_secuencia', [ano_eje, sec_ejec, expediente, ciclo, fase, secuencia, correlativo],
           [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM staged_expediente_secuencia
    UNION ALL
    SELECT 'expediente_meta',
           [ano_eje, sec_ejec, expediente, ciclo, fase, secuencia, correlativo, id_clasificador, sec_func],
           [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM staged_expediente_meta
), keys AS (
    SELECT table_name, list_count(key) = len(key) AS complete, count(*) AS copies, count(DISTINCT content) AS versions
    FROM keyed
    GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (complete) AS distinct_keys,
       count(*) FILTER (complete AND copies > 1) AS repeated_keys,
       count(*) FILTER (complete AND versions > 1) AS conflicting_keys
FROM (
    VALUES ('certificado'), ('certificado_fase'), ('certificado_secuencia'), ('certificado_meta'),
           ('expediente'), ('expediente_fase'), ('expediente_secuencia'), ('expediente_meta')
) listed (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY ALL
