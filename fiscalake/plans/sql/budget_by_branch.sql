SELECT p.id_periodo_pla, b.branch, sum(p.monto_pim)::DECIMAL(29, 2) AS pim
FROM vw_pim p
JOIN (SELECT DISTINCT id_area, idsuperior FROM dm_area) USING (id_area)
JOIN (VALUES (10000, 'INSTITUCION'), (11327, 'ADMINISTRACION CENTRAL'), (10468, 'FACULTADES')) b (idsuperior, branch)
    USING (idsuperior)
GROUP BY ALL
