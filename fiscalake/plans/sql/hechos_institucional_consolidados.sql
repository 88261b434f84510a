SELECT t.ano_eje AS anio, t.certificado AS num_certificado,
       if(b.cod_siaf_area IS NULL, '0000', cleaned(b.cod_siaf_area)) AS cod_siaf_area, t.monto
FROM certified_amounts t
LEFT JOIN certificate_area_bridge b ON b.ano_eje = t.ano_eje AND b.siaf_certificado = t.certificado
