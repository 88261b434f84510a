WITH areas AS (
    SELECT id_periodo_pla, cod_siaf_area,
           coalesce(sum(monto_pia), 0)::DECIMAL(29, 2) AS pia, coalesce(sum(monto_pim), 0)::DECIMAL(29, 2) AS pim
    FROM hechos_pim
    WHERE id_periodo_pla IS NOT NULL AND cod_siaf_area IS NOT NULL
    GROUP BY ALL
)
SELECT id_periodo_pla,
       (row_number() OVER (PARTITION BY id_periodo_pla ORDER BY abs(pim - pia) DESC, cod_siaf_area))::INT AS place,
       cod_siaf_area, pia, pim, (pim - pia)::DECIMAL(29, 2) AS change_amount,
       (pim - pia)::DOUBLE / nullif(pia, 0)::DOUBLE AS change_rate
FROM areas
QUALIFY place <= 10
