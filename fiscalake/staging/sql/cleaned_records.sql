SELECT cleaned(ano_eje) AS ano_eje, cleaned(certificad) AS certificad, cleaned(sec_ejec) AS sec_ejec,
       cleaned(tipo_certi) AS tipo_certi, cleaned(estado_reg) AS estado_reg, cleaned(cod_error) AS cod_error,
       cleaned(cod_mensa) AS cod_mensa, cleaned(estado_env) AS estado_env
FROM certificado
