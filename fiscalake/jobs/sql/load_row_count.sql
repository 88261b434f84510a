WITH counted (table_name, row_count) AS (
    SELECT 'certificado', count(*) FROM staged_certificado
    UNION ALL SELECT 'certificado_fase', count(*) FROM staged_certificado_fase
    UNION ALL SELECT 'certificado_secuencia', count(*) FROM staged_certificado_secuencia
    UNION ALL SELECT 'certificado_meta', count(*) FROM staged_certificado_meta
    UNION ALL SELECT 'expediente', count(*) FROM staged_expediente
    UNION ALL SELECT 'expediente_fase', count(*) FROM staged_expediente_fase
    UNION ALL SELECT 'expediente_secuencia', count(*) FROM staged_expediente_secuencia
    UNION ALL SELECT 'expediente_meta', count(*) FROM staged_expediente_meta
)
SELECT table_name, row_count AS rows_written, row_count
FROM counted
