WITH details AS (
    SELECT 'dm_certificado' AS table_name, ano_eje, cod_siaf_area AS area_code, siaf_id_fuente AS source_code,
           generica, monto_clasificador AS monto
    FROM dm_certificado
    UNION ALL
    SELECT 'dm_expediente', ano_eje, area_siaf, fuente_siaf, generica, monto_nacional FROM dm_expediente
    UNION ALL
    SELECT 'hechos_pim', id_periodo_pla::VARCHAR, cod_siaf_area, fuente_siaf, id_generica::VARCHAR, monto_pim
    FROM hechos_pim
), with_area AS (
    SELECT table_name, ano_eje, area_code, monto FROM details
    UNION ALL
    SELECT 'hechos_institucional_consolidados', anio, cod_siaf_area, monto FROM hechos_institucional_consolidados
), unmatched AS (
    SELECT table_name, 'dm_area' AS lookup, ano_eje, area_code AS code, monto
    FROM with_area
    WHERE NOT EXISTS (SELECT 1 FROM dm_area WHERE cod_siaf_area = area_code)
    UNION ALL
    SELECT table_name, 'dm_fuente', ano_eje, source_code, monto
    FROM details
    WHERE NOT EXISTS (SELECT 1 FROM dm_fuente WHERE fuente_siaf = source_code)
    UNION ALL
    SELECT table_name, 'dm_generica', ano_eje, generica, monto
    FROM details
    WHERE NOT EXISTS (
        SELECT 1 FROM dm_generica WHERE generica = if(table_name = 'hechos_pim', id_generica::VARCHAR, cod_generica)
    )
)
SELECT table_name, lookup, ano_eje, code, count(*) AS row_count, sum(monto)::DECIMAL(29, 2) AS amount
FROM unmatched
GROUP BY ALL
