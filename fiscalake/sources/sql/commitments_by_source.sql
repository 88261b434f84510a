SELECT p.ano_eje, f.desc_fuente, count(*) AS phases, sum(p.monto_nacional)::DECIMAL(29, 2) AS committed
FROM staged_expediente_fase p
JOIN dm_fuente f ON trim(p.fuente_financ, ' ') = f.fuente_siaf
WHERE p.ciclo = 'G' AND p.fase = 'C'
GROUP BY ALL
