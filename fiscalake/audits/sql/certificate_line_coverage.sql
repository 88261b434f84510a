SELECT l.ano_eje,
       CASE
           WHEN NOT EXISTS (
               SELECT 1 FROM staged_certificado_secuencia m
               WHERE m.ano_eje = l.ano_eje AND m.certificado = l.certificado AND m.secuencia = l.secuencia
                 AND m.correlativo = l.correlativo
           ) THEN 'no_movement'
           WHEN NOT EXISTS (
               SELECT 1 FROM certifying_rows m
               WHERE m.ano_eje = l.ano_eje AND m.certificado = l.certificado AND m.secuencia = l.secuencia
                 AND m.correlativo = l.correlativo
           ) THEN 'other_document'
           WHEN NOT EXISTS (
               SELECT 1 FROM staged_certificado_fase p
               WHERE p.ano_eje = l.ano_eje AND p.certificado = l.certificado AND p.secuencia = l.secuencia
           ) THEN 'no_phase'
           WHEN NOT EXISTS (
               SELECT 1 FROM phases_with_source p
               WHERE p.ano_eje = l.ano_eje AND p.certificado = l.certificado AND p.secuencia = l.secuencia
           ) THEN 'no_source'
           WHEN NOT EXISTS (
               SELECT 1 FROM clasificador c WHERE c.codigo_siaf = l.id_clasificador AND c.activo_clasif = 1
           ) THEN 'no_classifier'
           WHEN NOT EXISTS (
               SELECT 1 FROM meta_institucional_siaf g JOIN meta_institucional USING (id_meta_institucional)
               WHERE g.sec_func = l.sec_func AND CAST(g.id_anio AS VARCHAR) = l.ano_eje
           ) THEN 'no_goal'
           ELSE 'in_mart'
       END AS outcome,
       count(*) AS line_count, sum(l.monto_nacional)::DECIMAL(29, 2) AS amount
FROM staged_certificado_meta l
GROUP BY 1, 2
