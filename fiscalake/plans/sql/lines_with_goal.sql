SELECT l.ano_eje, l.sec_func, l.certificado, l.secuencia, l.correlativo, l.monto_nacional,
       id_meta_institucional AS idmeta, nomb_met_ins
FROM staged_certificado_meta l
LEFT JOIN meta_institucional_siaf g ON g.sec_func = l.sec_func AND CAST(g.id_anio AS VARCHAR) = l.ano_eje
JOIN meta_institucional USING (id_meta_institucional)
