SELECT ano_eje, certificado AS num_certificado,
       if(b.cod_siaf_area IS NULL, '0000', cleaned(b.cod_siaf_area)) AS cod_siaf_area,
       secuencia, m.sec_ejec, l.monto_nacional AS monto_clasificador, cleaned(s.siaf_codigo) AS siaf_id_fuente,
       p.glosa, correlativo, l.id_clasificador AS siaf_id_clasificador, cleaned(c.cod_clasif) AS clasificador,
       cleaned(c.cod_clasif[1:2]) AS generica, m.cod_doc, m.num_doc, m.estado_envio, m.estado_registro,
       m.fecha_creacion_clt, id_meta_institucional AS idmeta, l.sec_func AS codmeta,
       cleaned(nomb_met_ins) AS nomb_met_ins
FROM (SELECT DISTINCT * EXCLUDE (monto_nacional) FROM certifying_rows) m
JOIN staged_certificado_fase p USING (ano_eje, certificado, secuencia)
JOIN staged_certificado_meta l USING (ano_eje, certificado, secuencia, correlativo)
LEFT JOIN certificate_area_bridge b (certificado, ano_eje, cod_siaf_area) USING (ano_eje, certificado)
JOIN fuente s ON s.siaf_codigo = trim(p.fuente_financ, ' ') AND s.esta_fuente = '1' AND s.id_fuente < 6
JOIN clasificador c ON c.codigo_siaf = l.id_clasificador AND c.activo_clasif = 1
JOIN meta_institucional_siaf g ON g.sec_func = l.sec_func AND CAST(g.id_anio AS VARCHAR) = l.ano_eje
JOIN meta_institucional USING (id_meta_institucional)
