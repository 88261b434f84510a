SELECT ano_eje, expediente, secuencia, certificado, certificado_secuencia, fuente_financ
FROM staged_expediente_fase
WHERE certificado IS NOT NULL AND fuente_financ <> '88'
