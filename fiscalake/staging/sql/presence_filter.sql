SELECT cleaned(ano_eje) AS ano_eje, cleaned(sec_ejec) AS sec_ejec, cleaned(expediente) AS expediente,
       cleaned(secuencia) AS secuencia, cleaned(ruc) AS ruc, mejor_fech AS mejor_fecha
FROM expediente_fase r
WHERE r.ruc IS NOT NULL AND r.mejor_fech IS NOT NULL
