-- Where each document names a license.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases(phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
           (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), mentions AS (
    SELECT doc, count(*) AS n, min(place) - 1 AS first_word, max(place) - 1 AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM placed JOIN phrases ON word = phrase[1] JOIN texts USING (doc)
    WHERE words[place : place + len(phrase) - 1] = phrase
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc)
