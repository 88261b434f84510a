SELECT ano_eje, certificado, (certified - coalesce(committed, 0))::DECIMAL(29, 2) AS uncommitted
FROM (SELECT ano_eje, certificado, sum(monto_nacional) AS certified FROM certifying_rows GROUP BY ALL)
LEFT JOIN (
    SELECT ano_eje, certificado, sum(monto_nacional) AS committed
    FROM staged_expediente_fase
    WHERE ciclo = 'G' AND fase = 'C'
    GROUP BY ALL
) USING (ano_eje, certificado)
WHERE certified > coalesce(committed, 0)
