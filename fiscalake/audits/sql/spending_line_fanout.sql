WITH lines AS (
    SELECT l.ano_eje, l.monto_nacional, (
        SELECT count(*)
        FROM movements_by_area m
        JOIN certified_phases USING (ano_eje, expediente, secuencia)
        WHERE m.ano_eje = l.ano_eje AND m.expediente = l.expediente AND m.secuencia = l.secuencia
          AND m.correlativo = l.correlativo
    ) * greatest(1, (
        SELECT count(DISTINCT [c.cod_clasif]) FROM clasificador c WHERE c.codigo_siaf = l.id_clasificador
    )) AS copies
    FROM staged_expediente_meta l
    WHERE l.ciclo = 'G' AND l.fase = 'D'
)
SELECT ano_eje, copies, count(*) AS line_count, sum(coalesce(monto_nacional, 0))::DECIMAL(29, 2) AS source_amount,
       sum(coalesce(monto_nacional, 0) * copies)::DECIMAL(29, 2) AS mart_amount
FROM lines
GROUP BY ALL
