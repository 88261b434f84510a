WITH lines AS (
    SELECT ano_eje, area_siaf, coalesce(monto_nacional, 0) AS amount, unnest(range(1, 13))::INT AS month_no,
           CASE sign(year(fecha_autorizacion) - ano_eje::INT)
               WHEN 0 THEN month(fecha_autorizacion) WHEN -1 THEN 1 ELSE 12
           END AS own_month
    FROM dm_expediente
)
SELECT ano_eje, area_siaf, month_no, sum(if(own_month = month_no, amount, 0))::DECIMAL(29, 2) AS accrued,
       sum(if(own_month <= month_no, amount, 0))::DECIMAL(29, 2) AS accrued_to_date,
       accrued_to_date::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS share_of_year
FROM lines
GROUP BY 1, 2, 3
