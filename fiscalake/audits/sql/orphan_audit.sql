WITH links (child_table, row_count, orphan_rows, orphan_amount) AS (
    SELECT 'certificado_fase', (SELECT count(*) FROM staged_certificado_fase), count(*), sum(monto_nacional)
    FROM staged_certificado_fase
    ANTI JOIN staged_certificado USING (ano_eje, sec_ejec, certificado)
    UNION ALL
    SELECT 'certificado_secuencia', (SELECT count(*) FROM staged_certificado_secuencia), count(*), sum(monto_nacional)
    FROM staged_certificado_secuencia
    ANTI JOIN staged_certificado_fase USING (ano_eje, sec_ejec, certificado, secuencia)
    UNION ALL
    SELECT 'certificado_meta', (SELECT count(*) FROM staged_certificado_meta), count(*), sum(monto_nacional)
    FROM staged_certificado_meta
    ANTI JOIN staged_certificado_secuencia USING (ano_eje, sec_ejec, certificado, secuencia, correlativo)
    UNION ALL
    SELECT 'expediente_fase', (SELECT count(*) FROM staged_expediente_fase), count(*), sum(monto_nacional)
    FROM staged_expediente_fase
    ANTI JOIN staged_expediente USING (ano_eje, sec_ejec, expediente)
    UNION ALL
    SELECT 'expediente_secuencia', (SELECT count(*) FROM staged_expediente_secuencia), count(*), sum(monto_nacional)
    FROM staged_expediente_secuencia
    ANTI JOIN staged_expediente_fase USING (ano_eje, sec_ejec, expediente, ciclo, fase, secuencia)
    UNION ALL
    SELECT 'expediente_meta', (SELECT count(*) FROM staged_expediente_meta), count(*), sum(monto_nacional)
    FROM staged_expediente_meta
    ANTI JOIN staged_expediente_secuencia USING (ano_eje, sec_ejec, expediente, ciclo, fase, secuencia, correlativo)
)
SELECT child_table, row_count, orphan_rows, coalesce(orphan_amount, 0)::DECIMAL(29, 2) AS orphan_amount
FROM links
