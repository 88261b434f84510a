SELECT cleaned(ano_eje) AS ano_eje, cleaned(r.expediente) AS numero, cleaned(r.expediente) AS numero_copia,
       cleaned(estado_env) AS estado, fecha_doc, NULL::VARCHAR AS area, NULL::VARCHAR AS observacion
FROM expediente r
