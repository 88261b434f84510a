SELECT ano_eje, sec_ejec, certificado, count(*) AS movement_count, sum(monto_nacional)::DECIMAL(29, 2) AS certified
FROM (
    SELECT *
    FROM staged_certificado_secuencia
    WHERE cod_doc IN ('086', '000') AND sec_ejec || certificado || secuencia || correlativo IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ano_eje, sec_ejec, certificado, secuencia, correlativo
        ORDER BY fecha_bd_oracle DESC NULLS LAST, fecha_modificacion_clt DESC NULLS LAST, monto_nacional DESC NULLS LAST
    )
)
GROUP BY ALL
