"""DuckDB reference queries for the parts of :mod:`strata.llm.queries` that SQL can express."""

_WORDS_SQL = r"""(
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

_WORD_POSITIONS_SQL = f"""(
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM {_WORDS_SQL})"""


def _build_ngrams_sql(n: int) -> str:
    ngram_expr = " || ' ' || ".join(
        f"lead(word, {offset}) OVER in_text" for offset in range(n)
    )
    return f"""(
    SELECT doc_id, place AS start, {ngram_expr} AS phrase FROM {_WORD_POSITIONS_SQL}
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place) QUALIFY phrase IS NOT NULL)"""


# Metrics from the quality query, excluding the pass/fail result of the line-level rules.
TEXT_METRICS = rf"""
WITH repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place
          FROM (FROM {_build_ngrams_sql(3)} QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(content, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM {_WORDS_SQL})
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

SUBSTRING_DEDUP = f"""
WITH removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
    FROM (FROM {_build_ngrams_sql(50)} QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM {_WORD_POSITIONS_SQL} ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM {_WORDS_SQL} LEFT JOIN kept USING (doc_id)
"""
