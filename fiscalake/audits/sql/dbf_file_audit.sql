WITH files AS (
    SELECT ruta, octet_length(contenido) AS size_bytes, hex(contenido) AS digits,
           TRY_CAST('0x' || digits[15:16] || digits[13:14] || digits[11:12] || digits[9:10] AS BIGINT) AS records,
           TRY_CAST('0x' || digits[19:20] || digits[17:18] AS BIGINT) AS header_length,
           TRY_CAST('0x' || digits[23:24] || digits[21:22] AS BIGINT) AS record_length,
           CASE
               WHEN size_bytes < 32 OR size_bytes < header_length THEN 'no_header'
               WHEN size_bytes < header_length + records * record_length THEN 'cut_short'
               ELSE 'ok'
           END AS status
    FROM archivo_dbf
    WHERE suffix(nombre, '.dbf')
), counted AS (
    SELECT *, len(list_filter(
        range(if(status = 'ok', records, NULL)),
        lambda i: substring(digits, 2 * (header_length + i * record_length) + 1, 2) = '2A'
    )) AS deleted_records
    FROM files
)
SELECT ruta, size_bytes, status, if(status = 'no_header', NULL, records) AS declared_records,
       records - deleted_records AS live_records, deleted_records
FROM counted
