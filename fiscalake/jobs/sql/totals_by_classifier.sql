WITH lines AS (
    SELECT 'certified.totals' AS target, ano_eje, id_clasificador, monto_nacional FROM staged_certificado_meta
    UNION ALL
    SELECT 'accrued.totals', ano_eje, id_clasificador, monto_nacional
    FROM staged_expediente_meta
    WHERE ciclo = 'G' AND fase = 'D'
)
SELECT target, ano_eje, id_clasificador, count(*) AS line_count, sum(monto_nacional)::DECIMAL(29, 2) AS amount
FROM lines
WHERE EXISTS (SELECT 1 FROM clasificador c WHERE c.codigo_siaf = lines.id_clasificador)
GROUP BY ALL
