SELECT cleaned(ano_eje) AS ano_eje, cleaned(certificad) AS certificado, cleaned(secuencia) AS secuencia,
       NULL::VARCHAR AS es_comprom, cleaned(ruc) AS ruc, cleaned(glosa) AS glosa, monto_naci AS monto, monto_naci
FROM certificado_fase r
WHERE r.es_comprom = 'S'
