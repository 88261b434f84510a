SELECT id_area, id_periodo_pla, id_fuente, id_clasificador, monto_pia, monto_pim
FROM vw_pim
WHERE id_area IN (SELECT id_area FROM area WHERE length(area_name) = 3 AND cod_siaf_area NOT IN ('0000', '0001'))
