WITH amounts (anio, cod_generica, modified, spent) AS (
    SELECT id_periodo_pla, (SELECT min(cod_generica) FROM dm_generica g WHERE g.id_generica = p.id_generica),
           monto_pim, 0
    FROM hechos_pim p
    WHERE id_periodo_pla BETWEEN 2022 AND 2024
    UNION ALL
    SELECT ano_eje::INT, generica, 0, monto_nacional FROM dm_expediente
)
SELECT anio, cod_generica,
       coalesce(sum(modified), 0)::DECIMAL(29, 2) AS pim, coalesce(sum(spent), 0)::DECIMAL(29, 2) AS accrued,
       (pim - accrued)::DECIMAL(29, 2) AS unspent, accrued::DOUBLE / nullif(pim, 0)::DOUBLE AS execution_rate
FROM amounts
GROUP BY 1, 2
