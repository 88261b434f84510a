SELECT grouping(ano_eje, area_siaf, fuente_siaf, generica)::INT AS level_mask,
       ano_eje, area_siaf, fuente_siaf, generica,
       count(*) AS line_count, count(DISTINCT file) AS file_count, sum(monto_nacional)::DECIMAL(29, 2) AS accrued
FROM (SELECT * REPLACE (trim(fuente_siaf, ' ') AS fuente_siaf), [ano_eje, expediente] AS file FROM dm_expediente)
GROUP BY CUBE (ano_eje, area_siaf, fuente_siaf, generica)
HAVING count(*) > 0
