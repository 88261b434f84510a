SELECT ano_eje, certificado, secuencia, glosa, siaf_codigo
FROM staged_certificado_fase
JOIN fuente ON siaf_codigo = trim(fuente_financ, ' ')
WHERE esta_fuente = '1' AND id_fuente < 6
