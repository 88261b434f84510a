WITH facts AS (
    SELECT anio, num_certificado, cod_siaf_area, sum(coalesce(monto, 0))::DECIMAL(29, 2) AS fact_amount
    FROM hechos_institucional_consolidados
    GROUP BY ALL
), details AS (
    SELECT ano_eje, num_certificado, cod_siaf_area,
           sum(coalesce(monto_clasificador, 0))::DECIMAL(29, 2) AS detail_amount
    FROM dm_certificado
    GROUP BY ALL
)
SELECT f.anio, f.num_certificado, f.cod_siaf_area, if(detail_amount IS NULL, 'no_detail', 'differs') AS status,
       fact_amount, detail_amount, (fact_amount - coalesce(detail_amount, 0))::DECIMAL(29, 2) AS difference
FROM facts f
LEFT JOIN details d ON d.ano_eje = f.anio AND d.num_certificado IS NOT DISTINCT FROM f.num_certificado
    AND d.cod_siaf_area IS NOT DISTINCT FROM f.cod_siaf_area
WHERE fact_amount IS DISTINCT FROM detail_amount
