SELECT array_to_string(
    list_transform(cells, lambda cell: CASE
        WHEN cell IS NULL THEN '\N'
        WHEN regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
        ELSE cell
    END),
    ','
) AS record
FROM (SELECT [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM staged_certificado_fase)
