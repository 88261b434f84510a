SELECT siaf_certificado, CAST(id_anio AS VARCHAR) AS ano_eje, count(*) AS grants
FROM granted_requests r
WHERE EXISTS (
    SELECT 1 FROM staged_certificado c WHERE c.certificado = r.siaf_certificado AND c.ano_eje = r.id_anio::VARCHAR
)
GROUP BY ALL
