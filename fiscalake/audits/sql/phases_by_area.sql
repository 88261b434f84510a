SELECT ano_eje, coalesce(sec_area, '0000') AS area_siaf, count(*) AS row_count,
       sum(monto_nacional)::DECIMAL(29, 2) AS amount
FROM staged_certificado_fase
GROUP BY ALL
