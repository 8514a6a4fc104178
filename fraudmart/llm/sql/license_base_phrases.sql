-- The columns of license_scan that its three base phrases fix.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), phrases(label, phrase) AS (
    VALUES ('cc-by', ['cc', 'by']),
           ('gpl', ['general', 'public', 'license']),
           ('reserved', ['all', 'rights', 'reserved'])
), places AS (
    SELECT doc_id, label, place - 1 AS start
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    JOIN phrases ON word = phrase[1]
    WHERE words[place : place + len(phrase) - 1] = phrase
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id)
GROUP BY doc_id
