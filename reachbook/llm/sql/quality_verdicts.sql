WITH split AS (
    SELECT doc_id, text,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS passage
    FROM placed
), recurring AS (
    SELECT doc_id, place FROM passages WHERE len(passage) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM recurring)
    GROUP BY doc_id
), stops AS (
    SELECT doc_id, count(*) AS n FROM placed
    WHERE list_contains(string_split(
        'the of and to a in is that it for was on with as be by are this from have '
        || 'de la le les et des en un une du que est pour dans qui sur au avec '
        || 'der die und den von zu das mit sich auf für ist im nicht ein eine '
        || 'el y los del se las por con una para', ' '), lower(word))
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           coalesce(stops.n, 0) AS n_stop_words,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated.n, 0) AS n_repeat_words
    FROM split LEFT JOIN repeated USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       concat_ws(',',
           if(n_words < 20, 'too_short', NULL),
           if(100 * n_repeat_words > 30 * n_words, 'repeated_passages', NULL),
           if(word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words, 'word_length', NULL),
           if(n_symbols > 0.1 * n_words, 'symbols', NULL),
           if(n_capitals > 0.3 * word_chars, 'shouting', NULL),
           if(n_stop_words < 0.02 * n_words, 'few_stop_words', NULL),
           if(n_dup_lines > 0.5 * n_lines, 'repeated_lines', NULL)) AS failed_rules,
       failed_rules = '' AS kept
FROM measured
