SELECT ano_eje, sec_ejec, certificado, sum(monto_nacional)::DECIMAL(29, 2) AS monto
FROM certifying_rows
GROUP BY ALL
