"""Brute-force DuckDB SQL reference implementations of :mod:`revisit.llm.queries`. Input ids must be unique."""

import string

_SPACE = r"\x20\x09-\x0D"


def _lower_ascii(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _words(table: str, key: str, separators: str, text: str) -> str:
    return f"SELECT {key}, regexp_extract_all(coalesce({text}, ''), '[^{separators}]+') AS words FROM {table}"


def _word_windows_sql(source: str, width: str) -> str:
    """Build SQL that expands ``source`` to a row per window of ``width`` words, with its ``start`` and ``phrase``."""
    starts = f"range(1, len(words) - {width} + 2)"
    phrases = f"list_transform({starts}, lambda i: array_to_string(words[i : i + {width} - 1], ' '))"
    return f"SELECT * EXCLUDE (words), unnest({starts}) AS start, unnest({phrases}) AS phrase FROM {source}"


# Connected components CTEs. Requires nodes (id) and links (one, other), with each edge listed in both directions.
_COMPONENTS = """
reach(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.one
), components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS ({_words("documents", "doc_id AS id", _SPACE, _lower_ascii("text"))}),
shingles AS (SELECT DISTINCT id, phrase FROM ({_word_windows_sql("split WHERE len(words) > 0", "least(2, len(words))")})),
nodes AS (SELECT id, count(phrase) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT a.id AS one, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (phrase) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN nodes a ON a.id = one JOIN nodes b ON b.id = other
    WHERE 100 * n >= 80 * (a.size + b.size - n)
), {_COMPONENTS}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

REPEATED_LINE_REPORT_SQL = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
keyed AS (SELECT *, {_lower_ascii(f"regexp_replace(line, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')")} AS key FROM lines),
common AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (SELECT *, coalesce(doc_id != owner, false) AS dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

_NOT_IN_WORDS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

CONTAMINATION_REPORT_SQL = f"""
WITH docs AS ({_words("documents", "doc_id", _NOT_IN_WORDS, _lower_ascii("text"))}),
items AS (
    SELECT *, least(10, len(words)) AS width
    FROM ({_words("benchmark", "item_id", _NOT_IN_WORDS, _lower_ascii("text"))}) WHERE len(words) > 0
), item_windows AS (SELECT DISTINCT item_id, phrase FROM ({_word_windows_sql("items", "width")})),
doc_windows AS ({_word_windows_sql("docs, (SELECT DISTINCT width FROM items)", "width")}),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM doc_windows JOIN item_windows USING (phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

SIMILAR_EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

REPEATED_PASSAGE_REPORT_SQL = f"""
WITH docs AS ({_words("documents", "doc_id", _SPACE, "text")}),
repeats AS (
    SELECT doc_id, start FROM ({_word_windows_sql("docs", "50")}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
