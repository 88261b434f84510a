SELECT DISTINCT v.siaf_certificado, c.ano_eje, a.cod_siaf_area
FROM vw_certificacion v
JOIN memo_requerimiento m USING (id_memo_requerimiento, id_anio)
JOIN area a USING (id_area)
JOIN staged_certificado c ON c.ano_eje = CAST(v.id_anio AS VARCHAR) AND c.certificado = v.siaf_certificado
WHERE v.esta_cert = 'A' AND v.tipo_cert = 'DP'
