-- The product is formed in integers, in units of 10^-17, so that it is rounded only once.
WITH foreign_movements AS (
    SELECT ano_eje, sec_ejec, expediente, ciclo, fase, secuencia, correlativo, moneda, monto, tipo_cambio,
           monto_nacional,
           replace(monto::VARCHAR, '.', '')::HUGEINT * replace(tipo_cambio::VARCHAR, '.', '')::HUGEINT AS product,
           sign(product) * ((abs(product) + 500000000000000) // 1000000000000000) AS cents,
           (cents::DECIMAL(29, 0) * 0.01)::DECIMAL(29, 2) AS expected_amount,
           (monto_nacional - expected_amount)::DECIMAL(29, 2) AS difference
    FROM staged_expediente_secuencia
    WHERE moneda <> 'S/.'
)
SELECT * EXCLUDE (product, cents)
FROM foreign_movements
WHERE abs(difference) > 0.05
