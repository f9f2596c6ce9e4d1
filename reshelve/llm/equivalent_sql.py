"""Brute-force DuckDB reference SQL for the results of some queries, or their leading columns."""

_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6), lambda i: words[i : i + 7])) AS eight
    FROM split
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
         range(8) AS steps(step)
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           list_filter(string_split(text, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeated USING (doc_id)
)
SELECT doc_id, n_words, coalesce(word_chars, 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM counted
"""

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORDS_SQL = f"regexp_extract_all(coalesce({_LOWERCASE_SQL}, ''), '{_WORD_PATTERN}')"

BENCHMARK_HITS_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item, width, unnest(list_transform(range(1, len(words) - width + 2),
               lambda i: array_to_string(words[i : i + width - 1], ' '))) AS quote
    FROM items WHERE width > 0
), doc_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest(list_transform(range(1, len(words) - width + 2),
               lambda i: array_to_string(words[i : i + width - 1], ' '))) AS quote
    FROM docs, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS quoted
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS place
          FROM doc_windows JOIN item_windows USING (width, quote))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(quoted), 0) AS n_items,
       sha256(coalesce(array_to_string(quoted, ','), '')) AS items_sha256,
       quoted IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(coalesce({_LOWERCASE_SQL}, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
               range(1, if(len(words) = 0, 1, greatest(len(words) - 2, 2))),
               lambda i: array_to_string(words[i : i + 3], ' '))) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, len(shingles) AS n_shingles, min(found) AS component_id, count(*) AS group_size
FROM reached JOIN sets USING (doc_id)
GROUP BY ALL
"""
