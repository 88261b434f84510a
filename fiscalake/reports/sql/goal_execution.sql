WITH goals AS (
    SELECT DISTINCT CAST(id_anio AS VARCHAR) AS ano_eje, sec_func, id_meta_institucional
    FROM meta_institucional_siaf
    SEMI JOIN meta_institucional USING (id_meta_institucional)
), amounts (ano_eje, idmeta, reserved, spent) AS (
    SELECT ano_eje, idmeta, monto_clasificador, 0 FROM dm_certificado
    UNION ALL
    SELECT ano_eje, id_meta_institucional, 0, monto_nacional
    FROM staged_expediente_meta
    JOIN goals USING (ano_eje, sec_func)
    WHERE ciclo = 'G' AND fase = 'D'
)
SELECT ano_eje, idmeta,
       coalesce(sum(reserved), 0)::DECIMAL(29, 2) AS certified, coalesce(sum(spent), 0)::DECIMAL(29, 2) AS accrued,
       accrued::DOUBLE / nullif(certified, 0)::DOUBLE AS execution_rate
FROM amounts
GROUP BY 1, 2
