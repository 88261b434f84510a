SELECT ano_eje, sec_ejec, certificad AS certificado, secuencia, correlativ AS correlativo,
       NULL::VARCHAR AS estado_registro2, NULL::VARCHAR AS estado_envio2, NULL::VARCHAR AS secuencia_solicitud,
       NULL::VARCHAR AS flg_interfase
FROM certificado_secuencia
