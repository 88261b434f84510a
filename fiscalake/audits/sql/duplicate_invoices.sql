SELECT p.ruc, upper(trim(m.num_doc, ' ')) AS invoice, m.monto_nacional,
       count(DISTINCT (ano_eje, sec_ejec, expediente)) AS file_count,
       min(m.fecha_doc) AS first_date, max(m.fecha_doc) AS last_date
FROM staged_expediente_secuencia m
JOIN staged_expediente_fase p USING (ano_eje, sec_ejec, expediente, ciclo, fase, secuencia)
WHERE ciclo = 'G' AND fase = 'D' AND m.monto_nacional > 0 AND p.ruc IS NOT NULL AND invoice <> ''
GROUP BY ALL
HAVING file_count >= 2
