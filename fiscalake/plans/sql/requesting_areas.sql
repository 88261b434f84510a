SELECT id_memo_requerimiento, id_anio, cod_siaf_area
FROM memo_requerimiento
JOIN area USING (id_area)
