WITH phases AS (
    SELECT 'certificado_fase' AS table_name, ano_eje, fuente_financ, monto_nacional FROM staged_certificado_fase
    UNION ALL
    SELECT 'expediente_fase', ano_eje, fuente_financ, monto_nacional FROM staged_expediente_fase
), lines AS (
    SELECT 'certificado_meta' AS table_name, ano_eje, id_clasificador, sec_func, monto_nacional
    FROM staged_certificado_meta
    UNION ALL
    SELECT 'expediente_meta', ano_eje, id_clasificador, sec_func, monto_nacional FROM staged_expediente_meta
), unmatched AS (
    SELECT table_name, 'fuente' AS lookup, ano_eje, trim(fuente_financ, ' ') AS code, monto_nacional
    FROM phases p
    WHERE NOT EXISTS (SELECT 1 FROM fuente WHERE siaf_codigo = trim(p.fuente_financ, ' '))
    UNION ALL
    SELECT table_name, 'clasificador', ano_eje, id_clasificador, monto_nacional
    FROM lines l
    WHERE NOT EXISTS (SELECT 1 FROM clasificador WHERE codigo_siaf = l.id_clasificador)
    UNION ALL
    SELECT table_name, 'meta_institucional', ano_eje, sec_func, monto_nacional
    FROM lines l
    WHERE NOT EXISTS (
        SELECT 1 FROM meta_institucional_siaf s JOIN meta_institucional USING (id_meta_institucional)
        WHERE s.sec_func = l.sec_func AND CAST(s.id_anio AS VARCHAR) = l.ano_eje
    )
)
SELECT table_name, lookup, ano_eje, code, count(*) AS row_count, sum(monto_nacional)::DECIMAL(29, 2) AS amount
FROM unmatched
GROUP BY ALL
