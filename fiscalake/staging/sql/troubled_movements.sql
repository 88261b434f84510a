SELECT cleaned(ano_eje) AS ano_eje, cleaned(sec_ejec) AS sec_ejec, cleaned(expediente) AS expediente,
       cleaned(secuencia) AS secuencia, cleaned(correlativ) AS correlativo, fecha_doc, monto_naci AS monto_nacional
FROM expediente_secuencia
WHERE estado_env = 'R' OR fecha_bd_o > fecha_doc + 30
