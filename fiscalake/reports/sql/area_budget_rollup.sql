WITH RECURSIVE subtree (top, member) AS (
    SELECT id_area, id_area FROM area WHERE id_area IS NOT NULL
    UNION
    SELECT s.top, a.id_area FROM subtree s JOIN area a ON a.id_parent_area = s.member
)
SELECT top AS id_area, id_periodo_pla,
       coalesce(sum(monto_pim) FILTER (member = top), 0)::DECIMAL(29, 2) AS own_pim,
       coalesce(sum(monto_pim), 0)::DECIMAL(29, 2) AS subtree_pim, count(DISTINCT member) AS funded_areas
FROM subtree
JOIN vw_pim p ON p.id_area = member
WHERE id_periodo_pla IS NOT NULL
GROUP BY 1, 2
