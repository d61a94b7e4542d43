-- The places where each document names one of the three commonest licenses without any error.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
named AS (
    SELECT doc_id, len(words) AS n_words, list_filter([
        {'word': i - 1, 'label': CASE
            WHEN words[i] IN ('mit', 'apache') AND words[i + 1] = 'license' THEN words[i]
            WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
        END}
        FOR i IN range(1, len(words))
    ], lambda place: place.label IS NOT NULL) AS places
    FROM texts
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].word AS first_word,
    places[-1].word AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([p.label FOR p IN places])), ','), '')
        AS base_labels
FROM named
