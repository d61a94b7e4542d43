-- The divergence of each source from the others and from its language, term by term.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
),
occurrences AS MATERIALIZED (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
vocabulary AS (
    SELECT lang, term,
        1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM occurrences GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
),
shares AS (
    SELECT lang, source, term, q, count(doc) AS n,
        1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN vocabulary USING (lang)
    LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY lang, source, term, q
),
addends AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, 0 AS addend
    FROM (SELECT DISTINCT lang, source FROM docs) a
    JOIN (SELECT DISTINCT lang, source FROM docs) b USING (lang)
    WHERE a.source <> b.source
    UNION ALL
    SELECT lang, a.source, 'pair', b.source, (a.p - b.p) * (a.p - b.p) // b.p
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, sum(addend)::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY sum(addend) DESC, item)::INT AS rank
FROM addends GROUP BY lang, source, part, item
QUALIFY part = 'pair' OR rank <= 200
