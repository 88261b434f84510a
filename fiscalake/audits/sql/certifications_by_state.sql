SELECT CAST(id_anio AS VARCHAR) AS ano_eje, esta_cert, tipo_cert, count(*) AS row_count
FROM vw_certificacion
GROUP BY ALL
