SELECT ano_eje, certificad AS certificado, sec_ejec, tipo_certi AS tipo_certificado, estado_reg AS estado_registro,
       cod_error, cod_mensa, estado_env AS estado_envio
FROM certificado
