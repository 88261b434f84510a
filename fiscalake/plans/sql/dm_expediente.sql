SELECT ano_eje, m.sec_ejec, coalesce(m.sec_area, '0000') AS area_siaf, expediente, m.fase, secuencia, correlativo,
       m.ciclo, p.certificado, p.certificado_secuencia, m.fecha_autorizacion, p.fuente_financ AS fuente_siaf,
       cleaned(c.cod_clasif) AS clasificador, cleaned(c.cod_clasif[1:2]) AS generica, l.monto_nacional,
       m.cod_doc, m.num_doc, l.estado_envio, l.id_clasificador AS siaf_id_clasificador
FROM movements_by_area m
JOIN certified_phases p USING (ano_eje, expediente, secuencia)
JOIN staged_expediente_meta l USING (ano_eje, expediente, secuencia, correlativo, ciclo, fase)
LEFT JOIN (SELECT DISTINCT cod_clasif, codigo_siaf FROM clasificador) c ON c.codigo_siaf = l.id_clasificador
