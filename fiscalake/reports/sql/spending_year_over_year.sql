WITH classes AS (
    SELECT ano_eje, area_siaf, generica, coalesce(sum(monto_nacional), 0)::DECIMAL(29, 2) AS accrued
    FROM dm_expediente
    GROUP BY ALL
)
SELECT c.*, p.accrued AS previous_accrued, (c.accrued - p.accrued)::DOUBLE / nullif(abs(p.accrued), 0)::DOUBLE AS growth
FROM classes c
LEFT JOIN classes p ON p.ano_eje::INT = c.ano_eje::INT - 1 AND p.area_siaf = c.area_siaf
    AND p.generica IS NOT DISTINCT FROM c.generica
