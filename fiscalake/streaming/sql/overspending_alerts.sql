WITH months AS (
    SELECT ano_eje, certificado, mes_ctb, sum(coalesce(monto_nacional, 0)) AS amount,
           sum(amount) OVER (PARTITION BY ano_eje, certificado ORDER BY mes_ctb) AS to_date
    FROM staged_expediente_fase
    WHERE ciclo = 'G' AND fase = 'D' AND regexp_full_match(mes_ctb, '0[1-9]|1[0-2]')
    GROUP BY 1, 2, 3
), limits AS (
    SELECT ano_eje, certificado, sum(coalesce(monto_nacional, 0))::DECIMAL(29, 2) AS certified
    FROM certifying_rows
    GROUP BY ALL
)
SELECT ano_eje, certificado, certified, sum(amount)::DECIMAL(29, 2) AS accrued,
       min(mes_ctb) FILTER (to_date > certified) AS first_month
FROM months
JOIN limits USING (ano_eje, certificado)
GROUP BY ALL
HAVING accrued > certified
