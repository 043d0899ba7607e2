WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT doc_id, words, unnest([4, 8]) AS width FROM texts)
), covered AS (
    SELECT doc_id, count(DISTINCT place) FILTER (width = 8) AS by_eight,
           count(DISTINCT place) FILTER (width = 4) AS by_four
    FROM (SELECT doc_id, width, unnest(range(start, start + width)) AS place
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1))
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           coalesce(by_eight, 0) AS n_repeat_words, coalesce(by_four, 0) AS n_covered_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           CASE WHEN NOT base_failed AND n_repeat_words > 200
                THEN [hash(words[i:i + 200]) FOR i IN range(1, n_words - 199)]
                ELSE [] END AS long_passages
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND 100 * n_covered_words <= 50 * n_words
           AND len(long_passages) = len(list_distinct(long_passages)) AS kept,
       n_covered_words
FROM measures
