SELECT CASE
           WHEN NOT coalesce(regexp_full_match(ano_eje, '[0-9]{4}'), false) THEN 'bad_year'
           WHEN ano_eje NOT IN ('2022', '2023', '2024') THEN 'other_year'
           WHEN cleaned(sec_ejec) || cleaned(expediente) || cleaned(ciclo) || cleaned(fase) || cleaned(secuencia)
               || cleaned(correlativ) IS NULL THEN 'missing_key'
           WHEN monto_naci IS NULL THEN 'missing_amount'
           ELSE 'loaded'
       END AS outcome,
       count(*) AS row_count, sum(monto_naci)::DECIMAL(29, 2) AS amount
FROM expediente_secuencia
GROUP BY ALL
