SELECT id_memo_requerimiento, id_anio, siaf_certificado
FROM vw_certificacion
WHERE esta_cert = 'A' AND tipo_cert = 'DP'
