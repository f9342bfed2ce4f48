"""DuckDB reference SQL for the exact corpus queries, comparing text directly."""

import string

TABLES = ("documents", "benchmark")

_TEXT_EXPR = "coalesce(text, '')"
_LOWER_TEXT_EXPR = (
    f"translate({_TEXT_EXPR}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NORMALIZED_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _words(table: str, key: str, text_expr: str, pattern: str) -> str:
    """Build SQL that tokenizes a table's texts into one row per ``word``, with its 1-based position in ``place``."""
    return f"""
    SELECT {key}, unnest(found) AS word, unnest(range(1, len(found) + 1)) AS place
    FROM (SELECT {key}, regexp_extract_all({text_expr}, {pattern}) AS found FROM {table})"""


def _word_windows_sql(words_table: str, key: str, size: int) -> str:
    """Build SQL for sliding windows of up to ``size`` words, with their ``content`` and word count ``n``."""
    return f"""
    SELECT {key}, place, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS n FROM {words_table}
    WINDOW ahead AS (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS ({_words("documents", "doc_id", _LOWER_TEXT_EXPR, _WORD_PATTERN)}),
shingles AS (SELECT DISTINCT doc_id, content FROM ({_word_windows_sql("words", "doc_id", 5)}) WHERE n = 5 OR place = 1),
sizes AS (SELECT doc_id, count(content) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n FROM shingles a JOIN shingles b USING (content) GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other_id FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

REPEATED_BYTES = f"""
WITH texts AS (SELECT doc_id, encode({_TEXT_EXPR}) AS raw FROM documents),
bytes AS (
    SELECT doc_id, place, hex(raw[place:place]) AS digits,
        IF(place + 399 <= octet_length(raw), md5(raw[place:place + 399]), NULL) AS digest
    FROM (SELECT *, unnest(range(1, octet_length(raw) + 1)) AS place FROM texts)),
judged AS (SELECT *, count(digest) OVER (PARTITION BY digest) > 1 AS repeats FROM bytes),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS removed FROM judged),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""

REPEATED_WORDS = f"""
WITH words AS ({_words("documents", "doc_id", _TEXT_EXPR, _WORD_PATTERN)}),
repeats AS (
    SELECT doc_id, place FROM ({_word_windows_sql("words", "doc_id", 20)}) WHERE n = 20
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS MATERIALIZED (SELECT row_number() OVER () AS item_no, item_id::VARCHAR AS item_id, text FROM benchmark),
item_words AS ({_words("items", "item_no", _LOWER_TEXT_EXPR, _NORMALIZED_WORD_PATTERN)}),
patterns AS (
    SELECT item_id, content FROM ({_word_windows_sql("item_words", "item_no", 10)}) JOIN items USING (item_no)
    WHERE n = 10 OR place = 1),
words AS ({_words("documents", "doc_id", _LOWER_TEXT_EXPR, _NORMALIZED_WORD_PATTERN)}),
passages AS ({" UNION ALL ".join(f"({_word_windows_sql('words', 'doc_id', size)})" for size in range(1, 11))}),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + n)) AS place FROM passages JOIN patterns USING (content))
SELECT doc_id, count(DISTINCT words.place) AS n_words, count(DISTINCT hits.place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hits.place) > 0 AS contaminated
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN hits USING (doc_id, place) GROUP BY doc_id"""
