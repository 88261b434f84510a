SELECT ano_eje, certificado, secuencia, correlativo, m.sec_ejec, l.id_clasificador, l.sec_func, l.monto_nacional
FROM certifying_movement_totals m
JOIN staged_certificado_meta l USING (ano_eje, certificado, secuencia, correlativo)
