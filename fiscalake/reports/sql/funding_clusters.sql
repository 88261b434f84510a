WITH RECURSIVE links AS (
    SELECT DISTINCT ano_eje, expediente, certificado
    FROM staged_expediente_fase
    WHERE ciclo = 'G' AND expediente IS NOT NULL AND certificado IS NOT NULL
), neighbours AS (
    SELECT DISTINCT ano_eje, a.certificado AS one, b.certificado AS other
    FROM links a
    JOIN links b USING (ano_eje, expediente)
), reached AS (
    SELECT ano_eje, one AS certificado, other FROM neighbours
    UNION
    SELECT r.ano_eje, r.certificado, n.other
    FROM reached r
    JOIN neighbours n ON n.ano_eje = r.ano_eje AND n.one = r.other
), members AS (
    SELECT ano_eje, certificado, min(other) AS cluster_id FROM reached GROUP BY ALL
), clusters AS (
    SELECT ano_eje, cluster_id, count(DISTINCT certificado) AS certificate_count,
           count(DISTINCT expediente) AS file_count
    FROM members
    JOIN links USING (ano_eje, certificado)
    GROUP BY ALL
)
SELECT ano_eje, certificado, cluster_id, certificate_count, file_count
FROM members
JOIN clusters USING (ano_eje, cluster_id)
