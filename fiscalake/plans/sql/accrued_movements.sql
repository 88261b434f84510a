SELECT ano_eje, expediente, secuencia, correlativo, sec_ejec, ciclo, fase, cod_doc, num_doc, fecha_autorizacion
FROM staged_expediente_secuencia
WHERE ciclo = 'G' AND fase = 'D' AND (fecha_mod IS NULL OR CAST(year(fecha_mod) AS VARCHAR) = ano_eje)
