"""DuckDB equivalents of the parts of :mod:`larder.llm.queries` that can be expressed in SQL."""

from larder.llm.text import WORD_PATTERN

TEXT_COUNTS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{WORD_PATTERN}') AS words,
        list_filter(string_split(whole, chr(10)), lambda l: regexp_matches(l, '{WORD_PATTERN}')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
    FROM numbered
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(phrase) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# Bitwise CRC-32 of the id's decimal string, using the reflected polynomial 0xEDB88320.
_ID_CHECKSUM_SQL = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN split(doc_id::TEXT, '')]),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295))"""

UNIGRAM_SCORES_SQL = f"""
WITH lowered AS (
    SELECT doc_id, {_ID_CHECKSUM_SQL} % 10 = 0 AS held_out, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '{WORD_PATTERN}') || ['the end']) AS token
    FROM lowered
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
    sum(log10((coalesce(n, 0) + 0.1)
        / (SELECT coalesce(sum(n), 0) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
