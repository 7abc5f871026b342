"""Detect personal data (PII) by bootstrapping from entities with a recognizable format.

Recognizers match email addresses, IP addresses, card numbers, phone numbers and secret keys. These
are the seeds. Their context words, such as ``call _`` or ``account number _``, become patterns, and
patterns and identifiers form a bipartite graph over the whole corpus. A pattern is scored by the
identifiers it matches, and an identifier by its best pattern (Riloff and Jones, 1999). Alternating
the two steps discovers identifiers that no recognizer covers. Everything runs as Spark SQL
expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    element_at,
    encode,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from meterflow.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    document_key,
    let,
    with_projection_barrier,
    temp_column_name,
    materialize,
    text_or_empty,
    workspace,
)

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARS = 48
_CUE_WORD = r"\p{L}+"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Recognizer:
    """A Java regex and a validator for its leftmost matches.

    A match that fails validation is dropped; shorter matches are not retried.
    """

    kind: str
    pattern: str
    passes: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def to_luhn_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), to_luhn_term)
    luhn_sum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(16, 19) & (luhn_sum % 10 == 0)


# Lookbehinds and possessive quantifiers keep matching linear and avoid deep recursion on long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    Recognizer("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
    Recognizer(
        "secret",
        r"""(?<=["'])[0-9a-f]{32,}+(?=["'])""",
        lambda value: value.rlike("[0-9]"),
    ),
)
# Candidates for a pattern's slot: sufficiently long tokens with several digits, or user handles.
_CANDIDATE = Recognizer(
    DISCOVERED_KIND,
    r"(?<![\p{L}\p{N}_./-])(?:@|(?=[A-Za-z./-]*+[0-9_]))[A-Za-z0-9]++(?:[_./-][A-Za-z0-9]++)*+",
    lambda value: (length(value) >= 6)
    & ((length(_extract_digits(value)) >= 3) | value.rlike("[@_]")),
)
KINDS = tuple(recognizer.kind for recognizer in (*RECOGNIZERS, _CANDIDATE))


@dataclass(frozen=True)
class AcceptanceCriteria:
    """Thresholds a pattern must meet before the identifiers it matches are trusted.

    Attributes:
        min_support: Minimum number of distinct trusted identifiers that the pattern matches.
        min_confidence: Minimum value of ``sum(trust) / (count + 1)`` over its identifiers.
        min_selectivity: Minimum fraction of its rarest word's occurrences that are in the pattern.
            This excludes patterns made up of common words, such as ``the _``.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_selectivity: float = 0.05


def find_personal_data(
    docs: DataFrame,
    extra_seeds: DataFrame | None = None,
    criteria: AcceptanceCriteria = AcceptanceCriteria(),
) -> DataFrame:
    """Add or replace the ``spans`` column, an array of ``kind``, ``start`` and ``end`` structs.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are ordered by kind
    as in ``KINDS``, then by start. Spans from different recognizers may overlap. Discovered spans,
    of kind ``identifier``, never overlap another span and are reported wherever their value occurs.

    Null or empty text has no spans, and long text is searched without truncation. Every row is
    returned, including duplicates and rows with a null id. Duplicates do not increase a pattern's
    support. Empty input returns no rows.

    Args:
        docs: A DataFrame with ``doc_id`` and ``text`` columns.
        extra_seeds: Additional seeds in a ``value`` column, such as known customer numbers.
        criteria: Thresholds for accepting a pattern.
    """
    is_recognized = col("kind") != DISCOVERED_KIND
    span = struct("kind", "start", "end").alias("span")
    ranked_span = struct(array_position(lit([*KINDS]), col("kind")), span)
    key_col = temp_column_name()
    spans_col = temp_column_name()
    with workspace(docs.sparkSession) as persist:
        mentions = _extract_mentions(docs)
        seeds = mentions.where(is_recognized).select("value")
        if extra_seeds is not None:
            seeds = seeds.union(extra_seeds.select("value").dropna())
        trusted = propagate_trust(
            _build_pattern_graph(mentions, docs, criteria), seeds, criteria
        )

        discovered = mentions.where(~is_recognized).join(trusted, "value", "semi")
        spans_by_doc = persist(
            mentions.where(is_recognized)
            .unionByName(discovered)
            .groupBy(col("key").alias(key_col))
            .agg(sort_array(collect_list(ranked_span)).span.alias(spans_col))
        )
        spans_by_doc = broadcast_if_small(spans_by_doc, mentions.count())
    return (
        docs.withColumn(key_col, document_key(text_or_empty()))
        .join(spans_by_doc, key_col, "left")
        .withColumn("spans", coalesce(spans_col, array()))
        .drop(key_col, spans_col)
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, criteria: AcceptanceCriteria
) -> DataFrame:
    """Propagate trust over distinct (``pattern``, ``value``) edges until no new value is trusted.

    Returns each trusted ``value`` with its ``trust`` score, which is 1 for a seed.
    """
    trusted = materialize(seeds.distinct().withColumn("trust", lit(1.0)))
    n_previous, n_trusted = 0, trusted.count()
    while n_trusted > n_previous:
        accepted_patterns = materialize(
            edges.join(trusted, "value", "left")
            .groupBy("pattern")
            .agg(
                count("trust").alias("support"),
                F.round(F.sum("trust") / (count("*") + 1), 9).alias("confidence"),
            )
            .where(col("support") >= criteria.min_support)
            .where(col("confidence") >= criteria.min_confidence)
        )
        matched_values = edges.join(accepted_patterns, "pattern").select(
            "value", "confidence"
        )
        trusted = materialize(
            trusted.union(matched_values)
            .groupBy("value")
            .agg(F.max("trust").alias("trust"))
        )
        n_previous, n_trusted = n_trusted, trusted.count()
    return trusted


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder. Text without spans, including null, is unchanged.
    """

    def replace_spans(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder does not consume one that is part of the text.
            utf32_bytes = substring(inputs.wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\0\0\xfe\xff"), utf32_bytes), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            gap_start = coalesce(get(inputs.ends, index - 1), lit(0))
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            gap = when(span.start >= gap_start, slice_text(gap_start, span.start))
            return concat(gap, placeholder)

        suffix = slice_text(
            element_at(inputs.ends, -1), (length(inputs.wide) / 4).cast("int")
        )
        return concat(array_join(transform(inputs.starts, render_segment), ""), suffix)

    def get_start_and_kind(span: Column) -> Column:
        return struct(span.start.alias("start"), span.kind.alias("kind"))

    # UTF-32 is fixed-width, so the cost of a substring does not depend on its offset.
    redaction_inputs = struct(
        encode(text, "UTF-32").alias("wide"),
        sort_array(transform(spans, get_start_and_kind)).alias("starts"),
        sort_array(spans.end).alias("ends"),
    )
    return when(size(spans) > 0, let(redaction_inputs, replace_spans)).otherwise(text)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Materialize the matches for each document ``key``, with offsets and surrounding context."""
    text = text_or_empty()
    matches = concat(
        *(_find_matches(text, recognizer) for recognizer in (*RECOGNIZERS, _CANDIDATE))
    )
    kind_window = Window.partitionBy("key", "kind").orderBy("number")
    candidate_docs = docs.where(text.rlike("[0-9@_]")).select(
        document_key(text).alias("key"), "text"
    )
    valid_matches = (
        with_projection_barrier(candidate_docs)
        .select("key", inline(matches))
        .distinct()
        .withColumn(
            "end", F.sum(col("gap") + length("value")).over(kind_window).cast("int")
        )
        .withColumn("start", col("end") - length("value"))
        .where("passes")
    )
    is_recognized = col("kind") != DISCOVERED_KIND
    start = col("start")
    end = col("end")
    doc_window = Window.partitionBy("key")
    last_end = F.max(when(is_recognized, end)).over(doc_window.orderBy(start))
    next_start = F.min(when(is_recognized, start)).over(
        doc_window.orderBy(start.desc())
    )
    overlaps_recognized = coalesce((last_end > start) | (next_start < end), lit(False))
    return materialize(
        valid_matches.withColumn("stays", is_recognized | ~overlaps_recognized)
        .where("stays")
        .select("key", "kind", "start", "end", "value", "before", "after")
    )


def _find_matches(text: Column, recognizer: Recognizer) -> Column:
    def build_match_structs(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(recognizer.pattern), 0),
            lambda value, index: struct(
                lit(recognizer.kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                recognizer.passes(value).alias("passes"),
                length(gaps[index]).alias("gap"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(split(text, recognizer.pattern), build_match_structs)


def _build_pattern_graph(
    mentions: DataFrame, docs: DataFrame, criteria: AcceptanceCriteria
) -> DataFrame:
    """Materialize the edges between each selective ``pattern`` and each ``value`` it matches."""
    before = reverse(_extract_cue_words(col("before")))
    after = _extract_cue_words(col("after"))
    slot = lit("_")
    context_patterns = array(
        array(get(before, 0), slot),
        array(get(before, 1), get(before, 0), slot),
        array(get(before, 0), slot, get(after, 0)),
        array(slot, get(after, 0), get(after, 1)),
    )
    edges = materialize(
        mentions.select("value", explode(context_patterns).alias("pattern"))
        .where(forall("pattern", lambda word: word.isNotNull()))
        .groupBy("pattern", "value")
        .count()
    )
    supported_patterns = materialize(
        edges.groupBy("pattern")
        .agg(F.sum("count").alias("n_mentions"), count("*").alias("n_values"))
        .where(col("n_values") >= criteria.min_support)
        .withColumn("word", explode("pattern"))
    )
    selective_patterns = materialize(
        supported_patterns.join(
            _count_words(docs, supported_patterns.select("word")), "word"
        )
        .where(col("n_mentions") >= criteria.min_selectivity * col("count"))
        .select("pattern")
        .distinct()
    )
    return materialize(edges.join(selective_patterns, "pattern", "semi").drop("count"))


def _count_words(docs: DataFrame, target_words: DataFrame) -> DataFrame:
    """Count each target ``word``, or every word if the targets are too large to broadcast."""
    words = docs.select(explode(_extract_cue_words(text_or_empty())).alias("word"))
    if target_words.count() <= MAX_BROADCAST_ROWS:
        words = words.join(broadcast(target_words), "word", "semi")
    return words.groupBy("word").count()


def _extract_cue_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_CUE_WORD), 0)
