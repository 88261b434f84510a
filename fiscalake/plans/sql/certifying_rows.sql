SELECT ano_eje, sec_ejec, certificado, secuencia, correlativo, cod_doc, num_doc, estado_envio, estado_registro,
       fecha_creacion_clt, monto_nacional
FROM staged_certificado_secuencia
WHERE cod_doc IN ('086', '000')
