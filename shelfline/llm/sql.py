"""DuckDB reference SQL that computes the expected results of the corpus queries in tests."""

QUALITY_FILTER_AUDIT = r"""
WITH split AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT *, lag(word) OVER along = word AS echoes, count(*) OVER (PARTITION BY n, word) AS uses,
           list(word) OVER (along ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS ahead
    FROM placed WINDOW along AS (PARTITION BY n ORDER BY place)
), repeats AS (
    SELECT *, len(ahead) = 8 AND count(*) OVER (PARTITION BY n, ahead) > 1 AS recurs FROM windows
), covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY n ORDER BY place ROWS 7 PRECEDING) AS inside
    FROM repeats
), per_text AS (
    SELECT n, sum(length(word)) AS chars, count_if(inside) AS inside, count_if(echoes) AS echoes,
           max(uses) AS uses
    FROM covered GROUP BY n
), measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(inside, 0)::BIGINT AS n_repeat_words, len(lines) AS n_lines,
           coalesce(echoes, 0)::BIGINT AS n_echo_words, coalesce(uses, 0) AS n_top_word,
           len(regexp_extract_all(body, '\p{L}')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM split LEFT JOIN per_text USING (n)
), judged AS (
    SELECT *, (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::INT
        + 4 * (100 * n_symbols > 10 * n_words)::INT
        + 8 * (100 * n_dup_lines > 30 * n_lines)::INT
        + 16 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
        + 32 * (100 * n_echo_words > 20 * n_words)::INT
        + 64 * (100 * n_top_word > 25 * n_words)::INT
        + 128 * (100 * n_letters < 60 * word_chars)::INT
        + 256 * (100 * n_capitals > 50 * n_letters)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits & 3 != 0 AS base_failed,
       failure_bits & 295 = 0 AND bit_count(failure_bits) <= 1 AS kept,
       n_lines, n_echo_words, n_top_word, n_letters, n_capitals, failure_bits,
       'standard-1' AS policy
FROM judged
"""
