"""Quality filtering: drop lines that fail a rule, then assess documents by how much was removed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.corpus import WORD_PATTERN, null_to_empty
from strata.llm.tasks import map_texts

LineRule = Callable[[Column], Column]

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]"""
_MENU_SEPARATOR_PATTERN = r" [|»›>·•/] "

# Menu and button labels, and phrases from legal and browser notices.
_MENU_LABEL_PATTERN = (
    r"(?i)^\W*(home|menu|search|next|previous|back to top|skip to (main )?content|read more"
    r"|log ?in|log ?out|sign (in|up|out)|contact us|about us|share( this)?)\W*$"
)
_NOTICE_PATTERN = (
    "all rights reserved|privacy policy|terms of (use|service)|cookie policy|uses? cookies"
    "|enable javascript|subscribe to our newsletter|click here|lorem ipsum"
)
# Longer lines containing a notice phrase are treated as prose rather than boilerplate.
_MAX_NOTICE_CHARS = 200


def _is_dense(
    line: Column, pattern: str, chars_per_match: int, at_least: int
) -> Column:
    match_count = F.regexp_count(line, F.lit(pattern))
    return match_count >= F.greatest(F.length(line) / chars_per_match, F.lit(at_least))


def is_navigation(line: Column) -> Column:
    """Flag menus and breadcrumbs: short items between separators, or a single menu label."""
    return line.rlike(_MENU_LABEL_PATTERN) | _is_dense(
        line, _MENU_SEPARATOR_PATTERN, 30, at_least=2
    )


def is_boilerplate(line: Column) -> Column:
    """Flag short legal, cookie or browser notices."""
    return (F.length(line) <= _MAX_NOTICE_CHARS) & line.rlike(f"(?i){_NOTICE_PATTERN}")


def has_noisy_punctuation(line: Column) -> Column:
    """Flag lines where symbols and repeated punctuation make up at least 10% of the characters."""
    return _is_dense(line, r"[#*$%&|<>!?](?<![\p{L}\p{N}][!?](?![!?]))", 10, at_least=3)


def has_no_sentence(line: Column) -> Column:
    """Flag lines with no sentence terminator. A paragraph truncated after a sentence passes."""
    return ~line.rlike(_SENTENCE_END_PATTERN)


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "noisy_punctuation": has_noisy_punctuation,
    "no_sentence": has_no_sentence,
}


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.4,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add cleaned ``text``, quality metrics and a pass/fail flag to each row. Requires no shuffle.

    - ``clean_text``: the deduplicated lines that contain a word and pass every rule.
    - ``failed_lines``: failed line count per rule; a line counts only for the first rule it fails.
    - ``lost_share``: the fraction of characters in non-blank lines that cleaning removed.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in
      a repeated trigram), all computed on the original text.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is at most ``max_lost_share``.

    Null text is treated as empty: its metrics and ``lost_share`` are zero, and it fails the length
    check. Rows are assessed independently, regardless of length or duplicates. Existing columns
    with these names are replaced.
    """

    def get_first_failed_rule(line: Column) -> Column:
        failures = [F.when(rule(line), name) for name, rule in rules.items()]
        return F.coalesce(*failures, F.lit(None).cast("string"))

    def label_line(line: Column) -> Column:
        return F.struct(line.alias("line"), get_first_failed_rule(line).alias("rule"))

    def count_failed_lines(rule_name: str) -> Column:
        return F.size(F.filter("_lines", lambda line: line["rule"] == rule_name)).alias(
            rule_name
        )

    non_blank_lines = F.filter(
        F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    word_stats = map_texts(
        _compute_word_stats, "struct<n_words:long,word_chars:long,n_repeat_words:long>"
    )
    passing_lines = F.filter("_lines", lambda line: line["rule"].isNull())["line"]
    with_metrics = _add_column_without_inlining(docs, "_counts", word_stats)
    with_metrics = _add_column_without_inlining(
        with_metrics, "_lines", F.transform(non_blank_lines, label_line)
    )
    with_metrics = _add_column_without_inlining(
        with_metrics, "_clean", F.array_distinct(passing_lines)
    )

    lines, n_words, n_repeat_words = map(
        F.col, ["_lines.line", "_counts.n_words", "_counts.n_repeat_words"]
    )
    lost_share = 1 - F.coalesce(
        F.try_divide(_count_chars(F.col("_clean")), _count_chars(lines)), F.lit(1.0)
    )
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return with_metrics.withColumns(
        {
            "n_words": n_words,
            "word_chars": F.col("_counts.word_chars"),
            "n_symbols": F.regexp_count(
                null_to_empty("text"), F.lit(_SYMBOL_PATTERN)
            ).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast(
                "long"
            ),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (lost_share <= max_lost_share),
            "lost_share": lost_share,
            "failed_lines": F.struct(*map(count_failed_lines, rules)),
            "clean_text": F.array_join("_clean", "\n"),
        }
    ).drop("_counts", "_lines", "_clean")


def _add_column_without_inlining(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression the optimizer cannot inline into downstream filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def _count_chars(lines: Column) -> Column:
    return F.length(F.array_join(lines, ""))


def _compute_word_stats(text: bytes) -> tuple[int, int, int]:
    words = text.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(repeat_positions),
    )
