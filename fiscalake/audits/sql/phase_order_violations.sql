WITH beginnings AS (
    SELECT ano_eje, sec_ejec, expediente, fase, min(fecha_doc) AS first_date
    FROM staged_expediente_secuencia
    WHERE ciclo = 'G' AND fase IN ('C', 'D', 'G', 'P')
    GROUP BY ALL
)
SELECT ano_eje, sec_ejec, expediente, later.fase, later.first_date, earlier.fase AS required_fase,
       earlier.first_date AS required_date, (earlier.first_date - later.first_date)::INT AS days_early
FROM beginnings later
JOIN beginnings earlier USING (ano_eje, sec_ejec, expediente)
WHERE earlier.fase || later.fase IN ('CD', 'DG', 'GP') AND later.first_date < earlier.first_date
