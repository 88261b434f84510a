WITH RECURSIVE faculties AS (
    SELECT id_area FROM area WHERE id_area = 10468
    UNION
    SELECT a.id_area FROM area a JOIN faculties f ON a.id_parent_area = f.id_area
)
SELECT id_anio, if(id_area IN (SELECT id_area FROM faculties), 10468, 11327)::BIGINT AS idsuperior,
       count(*) AS row_count
FROM memo_requerimiento
WHERE id_area IN (SELECT id_area FROM area)
GROUP BY 1, 2
