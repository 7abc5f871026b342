"""Line-level quality filtering: remove bad lines, then reject documents that lose too much text.

All checks are column expressions, so the corpus is evaluated in a single scan without a shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from meterflow.llm.frames import let, text_or_empty, with_struct_fields

LineRule = Callable[[Column], Column]

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_NOISY_PUNCTUATION = "[#*$%&|<>!?=~^]"
_WINDOW_WORDS = 3
_SENTENCE_END = r"""[.!?…:]["'“”‘’«»)\]]*+(?:\s|$)"""
# Sentence terminators in East Asian, Arabic, Indic, Armenian, Ethiopic, Burmese, Khmer and Tibetan
# scripts. Also matches Thai and Lao letters, since those scripts use no terminators.
_OTHER_SCRIPTS_END = r"[。．！？؟۔।॥։።။។།\x{0E01}-\x{0EDF}]"

# Lowercase phrases found in legal notices, consent banners and calls to action.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "licensed under",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "accept cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "click here",
    "lorem ipsum",
)
# Lowercase link labels that count as navigation when they are alone on a line.
MENU_LABELS = (
    "home",
    "menu",
    "next",
    "previous",
    "log in",
    "sign in",
    "sign up",
    "read more",
    "back to top",
    "skip to content",
)
_MAX_NOTICE_LENGTH = 200
_MAX_MENU_ITEM_LENGTH = 30


def is_navigation(line: Column) -> Column:
    """Flag menus and breadcrumbs (short items between separators) and standalone link labels."""
    n_separators = regexp_count(line, lit("[|>»›·•](?: |$)"))
    is_breadcrumb = (n_separators >= 2) & (
        F.length(line) <= n_separators * _MAX_MENU_ITEM_LENGTH
    )
    return is_breadcrumb | line.rlike(rf"(?iU)^\W*+(?:{'|'.join(MENU_LABELS)})\W*+$")


def is_boilerplate(line: Column) -> Column:
    """Flag short lines containing a boilerplate phrase. Longer paragraphs are not flagged."""
    has_phrase = let(
        lower(line), lambda text: reduce(or_, map(text.contains, BOILERPLATE_PHRASES))
    )
    return (F.length(line) <= _MAX_NOTICE_LENGTH) & has_phrase


def is_overpunctuated(line: Column) -> Column:
    """Flag lines with a high symbol ratio or many punctuation runs like ``!!`` and ``###``."""
    n_runs = regexp_count(line, lit(_NOISY_PUNCTUATION + "{2,}"))
    n_symbols = regexp_count(line, lit(_SYMBOL))
    length = F.length(line)
    is_noisy = (n_runs >= greatest(lit(2), length / 25)) | (n_symbols > length / 4)
    return line.rlike(_NOISY_PUNCTUATION) & is_noisy


def is_unpunctuated(line: Column) -> Column:
    """No sentence ends anywhere in the line. Prose that only lacks its last full stop stays."""
    return ~line.endswith(".") & ~line.rlike(f"{_SENTENCE_END}|{_OTHER_SCRIPTS_END}")


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "overpunctuated": is_overpunctuated,
    "unpunctuated": is_unpunctuated,
}


@dataclass(frozen=True)
class QualityRules:
    """Line-level rules and document-level thresholds for quality filtering.

    Attributes:
        line_rules: Predicates keyed by name. The first match is the line's removal reason.
        min_words: Minimum word count of the original document.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
        max_lost_percent: Maximum percentage of characters that cleaning may remove.
    """

    line_rules: Mapping[str, LineRule] = field(default_factory=LINE_RULES.copy)
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove low-quality lines from ``text`` and flag whether each document should be kept.

    Adds these columns, overwriting any with the same names:

    * Original text statistics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
      (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words covered by
      repeated word trigrams) and ``base_failed`` (too short or too repetitive).
    * Cleaning results: ``clean_text``, ``removals`` (the rule name for each removed line) and
      ``lost_chars``.
    * ``kept``: whether the document passes both the base checks and the removed-character limit.

    Null text is treated as empty and fails the minimum word count. Blank lines are preserved.
    Text is never truncated, and values exactly at a threshold pass. Rows are evaluated
    independently, so duplicate rows get identical results and empty input returns no rows.
    """
    text = text_or_empty()

    def build_assessment(counts: Column, lines: Column) -> Column:
        base_failed = (counts.n_words < rules.min_words) | (
            100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
        )
        passed = F.filter(lines, lambda line: line.fault.isNull())
        failed = F.filter(lines, lambda line: line.fault.isNotNull())
        lost_chars = _total_length(failed.text)
        within_loss_limit = 100 * lost_chars <= rules.max_lost_percent * _total_length(
            lines.text
        )
        return struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS),
            base_failed.alias("base_failed"),
            array_join(passed.text, "\n").alias("clean_text"),
            failed.fault.alias("removals"),
            lost_chars.alias("lost_chars"),
            (~base_failed & within_loss_limit).alias("kept"),
        )

    analysis = struct(
        _compute_text_stats(text).alias("counts"),
        _apply_line_rules(text, rules).alias("lines"),
    )
    return with_struct_fields(
        docs, let(analysis, lambda x: build_assessment(x.counts, x.lines))
    )


def _apply_line_rules(text: Column, rules: QualityRules) -> Column:
    def check_line(line: Column) -> Column:
        removal_reason = when(~line.rlike(_WORD), lit(None).cast("string"))
        for name, predicate in rules.line_rules.items():
            removal_reason = removal_reason.when(predicate(line), name)
        return struct(line.alias("text"), removal_reason.alias("fault"))

    return transform(split(text, "\n"), check_line)


def _compute_text_stats(text: Column) -> Column:
    def compute_counts(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
        values = (
            size(words),
            _total_length(words),
            regexp_count(text, lit(_SYMBOL)),
            let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            _repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    return let(regexp_extract_all(text, lit(_WORD), 0), compute_counts)


def _repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams: sort by hash to find candidates, then by text to confirm."""

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _WINDOW_WORDS)),
        ]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def resolve_ngram(hash_and_start: Column) -> Column:
        start = hash_and_start.bitwiseAND((1 << 32) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(start - get(starts, idx - 1), lit(_WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    candidates = _filter_duplicates_by_key(
        transform(starts, pack_hash_and_start), lambda x: shiftright(x, 32)
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, resolve_ngram), lambda x: x.text
    )
    n_covered = let(sort_array(repeated.start), count_covered_words)
    return when(size(words) > _WINDOW_WORDS, n_covered).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return items whose key occurs more than once. Sorting the items must also sort their keys."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, idx - 1)), key(get(sorted_items, idx + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), select_duplicates)


def _total_length(texts: Column) -> Column:
    return F.length(array_join(texts, "")).cast("long")
