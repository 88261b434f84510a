SELECT id_periodo_pla, id_fuente, cleaned(siaf_codigo) AS fuente_siaf, id_area,
       cleaned(cod_siaf_area) AS cod_siaf_area, id_clasificador AS id_generica, cleaned(nomb_clasif) AS generica,
       monto_pia, monto_pim
FROM vw_pim
JOIN area USING (id_area)
JOIN clasificador USING (id_clasificador)
JOIN fuente USING (id_fuente)
