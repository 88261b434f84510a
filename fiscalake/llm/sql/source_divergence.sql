WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM occurrences GROUP BY ALL HAVING count(DISTINCT document) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counted AS (
    SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL
), shares AS (
    SELECT lang, source, term, coalesce(counted.n, 0) AS held,
           1 + 1000000000 * (held + 5)::HUGEINT // sum(held + 5) OVER own AS p,
           1 + 1000000000 * (kept.n + 5)::HUGEINT // sum(kept.n + 5) OVER own AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN counted USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS distance
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0) AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE held > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
