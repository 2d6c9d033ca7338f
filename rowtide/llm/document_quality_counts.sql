-- The counts behind the quality rules, and whether a text is too short or too repetitive.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w || ' '
           || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS spelt
    FROM placed WINDOW w AS (PARTITION BY doc ORDER BY place)
), covered AS (
    SELECT doc, unnest(range(place, place + 5)) AS place
    FROM (FROM windows WHERE spelt IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, spelt) > 1)
), repeats AS (
    SELECT doc, count(DISTINCT place) AS repeated FROM covered GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc)
