WITH kept (filter_name, rows_kept) AS (
    SELECT 'active_type_2', count(*) FROM certificado WHERE estado_reg = 'A' AND tipo_certi = '2'
    UNION ALL SELECT 'mixed_list', count(*) FROM certificado WHERE tipo_certi = '1'
    UNION ALL SELECT 'blank_allowed', count(*) FROM certificado WHERE cod_error IN ('', '17')
    UNION ALL SELECT 'no_filter', count(*) FROM certificado
    UNION ALL VALUES ('number_for_text', 0), ('empty_list', 0), ('absent_field', 0)
)
SELECT filter_name, rows_kept, (SELECT count(*) FROM certificado) - rows_kept AS rows_rejected
FROM kept
