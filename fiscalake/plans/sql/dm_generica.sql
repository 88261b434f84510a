SELECT id_clasificador AS id_generica, cleaned(cod_clasif) AS cod_generica, cleaned(nomb_clasif) AS nomb_generica
FROM clasificador
WHERE id_nivel = 2
