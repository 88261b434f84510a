SELECT cleaned(siaf_codigo) AS fuente_siaf, cleaned(shouted) AS desc_fuente
FROM (SELECT *, upper(desc_fuente) AS shouted FROM fuente)
WHERE esta_fuente = '1' AND id_fuente < 6
