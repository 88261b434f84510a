WITH placed (id_area, area_name, cod_siaf_area, area_display_name, nivel, idsuperior) AS (
    SELECT id_area, area_name, cod_siaf_area, area_display_name, 2, if(id_parent_area = 10468, 10468, 11327)
    FROM area
    WHERE (length(area_name) = 3 AND cod_siaf_area NOT IN ('0000', '0001'))
       OR (length(area_name) = 5 AND id_parent_area = 10030 AND id_area IN (10383, 10385, 10390, 10395))
    UNION
    VALUES (10000, '000', '0000', 'INSTITUCION', 0, NULL),
           (11327, 'D65', '0001', 'ADMINISTRACION CENTRAL', 1, 10000),
           (10468, 'F', '1000', 'FACULTADES', 1, 10000)
)
SELECT id_area, cleaned(area_name) AS area_name, cleaned(cod_siaf_area) AS cod_siaf_area,
       cleaned(area_display_name) AS area_display_name, nivel, idsuperior::BIGINT AS idsuperior
FROM placed
