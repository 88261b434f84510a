WITH sides AS (
    SELECT ano_eje, certificado, reserved, spent, (coalesce(reserved, 0) - coalesce(spent, 0)) AS balance
    FROM (SELECT ano_eje, certificado, sum(coalesce(monto_nacional, 0)) AS reserved FROM certifying_rows GROUP BY ALL)
    FULL JOIN (SELECT ano_eje, certificado, sum(coalesce(monto_nacional, 0)) AS spent FROM dm_expediente GROUP BY ALL)
        USING (ano_eje, certificado)
)
SELECT ano_eje, certificado, coalesce(reserved, 0)::DECIMAL(29, 2) AS certified,
       coalesce(spent, 0)::DECIMAL(29, 2) AS accrued, balance::DECIMAL(29, 2) AS balance,
       CASE
           WHEN reserved IS NULL THEN 'uncertified'
           WHEN spent IS NULL THEN 'unused'
           WHEN balance < 0 THEN 'overspent'
           WHEN balance = 0 THEN 'spent'
           ELSE 'open'
       END AS status
FROM sides
WHERE certificado IS NOT NULL
