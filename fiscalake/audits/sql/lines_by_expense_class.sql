WITH classes AS (
    SELECT codigo_siaf, if(count(DISTINCT left(cod_clasif, 2)) > 1, 'ambiguous', min(left(cod_clasif, 2))) AS generica
    FROM clasificador
    WHERE activo_clasif = 1
    GROUP BY codigo_siaf
)
SELECT ano_eje, generica, count(*) AS row_count, sum(monto_nacional)::DECIMAL(29, 2) AS amount
FROM staged_certificado_meta
LEFT JOIN classes ON codigo_siaf = id_clasificador
GROUP BY ALL
