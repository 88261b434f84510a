WITH mart_rows (table_name, cells, amount) AS (
    SELECT 'dm_area', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM dm_area
    UNION ALL SELECT 'dm_fuente', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM dm_fuente
    UNION ALL SELECT 'dm_generica', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM dm_generica
    UNION ALL SELECT 'dm_certificado', [UNPACK(COLUMNS(*)::VARCHAR)], monto_clasificador FROM dm_certificado
    UNION ALL SELECT 'dm_expediente', [UNPACK(COLUMNS(*)::VARCHAR)], monto_nacional FROM dm_expediente
    UNION ALL SELECT 'hechos_pim', [UNPACK(COLUMNS(*)::VARCHAR)], monto_pim FROM hechos_pim
    UNION ALL SELECT 'hechos_institucional_consolidados', [UNPACK(COLUMNS(*)::VARCHAR)], monto
    FROM hechos_institucional_consolidados
)
SELECT table_name, count(cells) AS row_count, coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       sum(amount)::DECIMAL(29, 2) AS amount
FROM (
    VALUES ('dm_area'), ('dm_fuente'), ('dm_generica'), ('dm_certificado'), ('dm_expediente'), ('hechos_pim'),
           ('hechos_institucional_consolidados')
) marts (table_name)
LEFT JOIN mart_rows USING (table_name)
GROUP BY ALL
