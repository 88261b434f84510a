WITH amounts (anio, cod_siaf_area, fuente_siaf, opening, modified, reserved, spent) AS (
    SELECT id_periodo_pla, cod_siaf_area, fuente_siaf, monto_pia, monto_pim, 0, 0
    FROM hechos_pim
    WHERE id_periodo_pla BETWEEN 2022 AND 2024
    UNION ALL
    SELECT ano_eje::INT, cod_siaf_area, siaf_id_fuente, 0, 0, monto_clasificador, 0 FROM dm_certificado
    UNION ALL
    SELECT ano_eje::INT, area_siaf, trim(fuente_siaf, ' '), 0, 0, 0, monto_nacional FROM dm_expediente
)
SELECT anio, cod_siaf_area, fuente_siaf,
       coalesce(sum(opening), 0)::DECIMAL(29, 2) AS pia, coalesce(sum(modified), 0)::DECIMAL(29, 2) AS pim,
       coalesce(sum(reserved), 0)::DECIMAL(29, 2) AS certified, coalesce(sum(spent), 0)::DECIMAL(29, 2) AS accrued,
       accrued::DOUBLE / nullif(pim, 0)::DOUBLE AS execution_rate
FROM amounts
GROUP BY 1, 2, 3
