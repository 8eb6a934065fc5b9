"""DuckDB equivalents of the ``queries`` that can be expressed in SQL."""

RULE_VERDICTS = r"""
WITH parts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, body, words, lines, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM parts LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, [
        n_words < 50,
        100 * n_repeat_words > 50 * n_words,
        word_chars < 2 * n_words OR word_chars > 15 * n_words,
        n_symbols > 0.1 * n_words,
        n_dup_lines >= 3 AND n_dup_lines > 0.3 * len(lines),
        len(regexp_extract_all(body, '\p{Lu}{2,}')) > 0.5 * n_words,
        len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) > 0.4 * n_words,
        len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•] ')]) > 0.9 * len(lines),
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)$')]) > 0.3 * len(lines),
        n_repeat_words > 0.2 * n_words] AS fails
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    fails[1] OR fails[2] AS base_failed, NOT list_bool_or(fails[1:7]) AS kept,
    list_sum([1 << bit FOR bit IN range(10) IF fails[bit + 1]] || [0])::BIGINT AS failures,
    concat_ws(',', if(fails[1], 'too_short', NULL), if(fails[2], 'repetitive', NULL),
        if(fails[3], 'odd_word_length', NULL), if(fails[4], 'many_symbols', NULL),
        if(fails[5], 'repeated_lines', NULL), if(fails[6], 'shouting', NULL),
        if(fails[7], 'few_letters', NULL)) AS reasons,
    '2-standard' AS policy
FROM judged"""
