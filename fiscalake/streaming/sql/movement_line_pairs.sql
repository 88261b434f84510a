SELECT ano_eje, m.sec_ejec, expediente, secuencia, correlativo, m.fecha_autorizacion, l.id_clasificador, l.sec_func,
       l.monto_nacional
FROM staged_expediente_secuencia m
JOIN staged_expediente_meta l USING (ano_eje, expediente, ciclo, fase, secuencia, correlativo)
WHERE ciclo = 'G' AND fase = 'D'
