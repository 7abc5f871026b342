"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Frequent words are ranked by count, and each text is encoded as a sequence of those ranks. Adjacent
pairs are counted in tiles. The frequent pairs are then ranked and replace the words at the next
level, and so on: two adjacent bigrams overlap by one word and form a trigram. A phrase is never
more frequent than its subphrases (the Apriori property), so each level can prune the positions of
infrequent phrases while keeping the counts exact.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    call_function,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    floor,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from meterflow.llm import tiles
from meterflow.llm.arrays import (
    pack_blobs,
    list_lengths,
    to_list_array,
    iter_chunks,
    run_sums,
)
from meterflow.llm.frames import (
    broadcast_if_small,
    add_row_numbers,
    materialize,
    valid_text,
    workspace,
)
from meterflow.llm.lookups import KeyExtractor, Lookup

UNDETERMINED = "und"
BROADCAST_ENTRIES = 500_000

_SEGMENT_DELIMITER = r"[.,;:!?\x0A-\x0D]"
_BYTES_PER_ENTRY = 32


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Find phrases of 2 to ``max_words`` words occurring at least ``min_count`` times per language.

    ASCII letters are lowercased. Texts are split into segments on punctuation and line breaks, then
    into words on spaces and tabs. Phrases never span segments, and overlapping occurrences count.

    Returns ``lang``, its total word count ``n``, the phrase's ``words``, and these counts:
    ``heads[k]`` for the prefix ending at index k, ``tails[k]`` for the suffix starting at k, and
    ``longer`` for the most frequent returned phrase that contains this one, or 0 if there is none.

    A null text is treated as empty, a null ``lang`` as ``und``, and invalid UTF-8 as U+FFFD.
    Texts are never truncated, and duplicate rows are all counted. Empty input gives no rows, and
    other columns are ignored. ``broadcast_entries`` does not affect the result.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "a phrase must occur at least once and have at least two words"
        )
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNDETERMINED)))
    texts = docs.select(
        struct(lang.alias("lang"), valid_text().alias("text")).alias("document")
    )
    with workspace(docs.sparkSession) as persist_result:
        word_counts = _count_words(texts)
        ranked = _assign_ids_by_frequency(word_counts.where(col("count") >= min_count))
        levels = [_decode_words(ranked, word_counts)]
        sequences = texts
        for keys_of in [_words] + [tiles.adjacent_pairs] * (max_words - 2):
            sequences = _encode_keys(sequences, keys_of, ranked, broadcast_entries)
            ranked = _assign_ids_by_frequency(
                materialize(tiles.frequent_pairs(sequences, min_count))
            )
            levels.append(_decode_pairs(ranked, levels[-1]))
        phrase_dfs = map(
            _join_longer_phrases, levels[1:], [*levels[2:], levels[-1].limit(0)]
        )
        return persist_result(reduce(DataFrame.union, phrase_dfs))


def collocations(phrases: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score each phrase from :func:`frequent_phrases` by its lowest-scoring two-way split.

    A phrase that occurs ``a`` times, split into parts that occur ``l`` and ``r`` times, scores
    ``floor(1000 * a * n / (l * r))`` in exact arithmetic. Ties go to the earliest split. A phrase
    is dropped if a longer one accounts for at least ``subsumption_percent`` of its occurrences.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """

    def multiply_as_decimal(*counts: Column) -> Column:
        return math.prod(count.cast("decimal(19,0)") for count in counts)

    def score_split(split_index: Column) -> Column:
        left_count = col("heads")[split_index - 1]
        right_count = col("tails")[split_index]
        score = call_function(
            "div",
            1000 * multiply_as_decimal(phrase_count, col("n")),
            multiply_as_decimal(left_count, right_count),
        )
        return struct(
            score.alias("score"),
            split_index,
            left_count.alias("l"),
            right_count.alias("r"),
        )

    phrase_count = col("tails")[0]
    min_score_split = array_min(
        transform(sequence(lit(1), size("words") - 1), score_split)
    )
    return (
        phrases.where(100 * col("longer") < subsumption_percent * phrase_count)
        .withColumns(
            {
                "phrase": array_join("words", " "),
                "a": phrase_count,
                "cut": min_score_split,
            }
        )
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def top_n_per_language(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` best :func:`collocations` per language, with a 1-based ``rank``.

    Phrases are ordered by descending score, then descending frequency, then UTF-8 bytes. The top
    rows are first selected within hash buckets, so no single task ranks a whole language.
    """

    def select_top_n(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        rank = row_number().over(window).cast("long")
        return df.withColumn("rank", rank).where(col("rank") <= top_n)

    bucket = pmod(
        xxhash64("phrase"), lit(1 + math.isqrt(scored.count() // max(top_n, 1)))
    )
    return select_top_n(select_top_n(scored, "lang", bucket), "lang").select(
        "lang", "rank", *scored.columns[1:]
    )


def _words(documents: pa.StructArray) -> pa.ListArray:
    """Split each text into ``"<word> <lang>"`` keys, with a null ending each segment."""
    languages, texts = documents.flatten()
    segments = pc.split_pattern_regex(pc.ascii_lower(texts), _SEGMENT_DELIMITER)
    # Append a space so that each segment ends in an empty token, which becomes its null terminator.
    segment_words = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(segments.flatten(), "", " ")
    )
    words = segment_words.flatten()
    n_words = run_sums(list_lengths(segment_words), list_lengths(segments))
    nullable_words = pc.if_else(pc.equal(words, ""), None, words)
    word_languages = languages.take(np.repeat(np.arange(len(texts)), n_words))
    return to_list_array(
        pc.binary_join_element_wise(nullable_words, word_languages, " "), n_words
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["document"]):
                counts = pc.value_counts(_words(chunk).flatten().drop_null())
                yield pa.record_batch(counts.flatten(), ["key", "count"])

    partial_counts = texts.mapInArrow(count_partition, "key string, count long")
    return materialize(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def _assign_ids_by_frequency(counts: DataFrame) -> DataFrame:
    """Add a 0-based ``id`` in descending order of frequency."""
    ranked, n_ids = add_row_numbers(counts, "id", desc("count"), "key")
    if n_ids > tiles.MAX_IDS:
        raise ValueError(f"{n_ids} phrases of one length are too many; raise min_count")
    return ranked


def _encode_keys(
    df: DataFrame, keys_of: KeyExtractor, ranked: DataFrame, broadcast_entries: int
) -> DataFrame:
    """Encode a single-column DataFrame's keys as packed ``ids`` for the next level to count."""
    entry_size = 1 + floor(octet_length(col("key").cast("string")) / _BYTES_PER_ENTRY)
    lookup = Lookup(ranked.select("key", "count", "id"), broadcast_entries, entry_size)
    pack_ids = partial(_pack_ids, keys_of)
    encoded = lookup.with_result(
        df, "ids", col(df.columns[0]), keys_of, pack_ids, "binary"
    )
    return materialize(encoded.select("ids").where(length("ids") > 0))


def _pack_ids(
    keys_of: KeyExtractor, values: pa.Array, entries: pa.Table
) -> pa.BinaryArray:
    """Pack runs of ids and their terminating gaps. Isolated ids form no pair and are dropped."""
    keys = keys_of(values)
    matched_ids = entries["id"].take(pc.index_in(keys.flatten(), entries["key"]))
    ids = matched_ids.fill_null(tiles.GAP).to_numpy().astype(tiles.ID_TYPE)
    starts_pair = (ids != tiles.GAP) & (np.roll(ids, -1) != tiles.GAP)
    keep_mask = starts_pair | np.roll(starts_pair, 1) | np.roll(starts_pair, 2)
    return pack_blobs(ids[keep_mask], run_sums(keep_mask, list_lengths(keys)))


def _decode_words(ranked: DataFrame, word_counts: DataFrame) -> DataFrame:
    word, lang = (split("key", " ", 2)[index] for index in (0, 1))
    lang_totals = materialize(
        word_counts.groupBy(lang.alias("lang")).agg(F.sum("count").alias("n"))
    )
    count_cols = array("count").alias("heads"), array("count").alias("tails")
    decoded = ranked.select(
        "id", lang.alias("lang"), array(word).alias("words"), *count_cols
    )
    return decoded.join(broadcast_if_small(lang_totals), "lang")


def _decode_pairs(ranked: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Rebuild each phrase from its ``left`` and ``right`` subphrases, each one word shorter."""
    prefixes = previous_level.select(
        col("id").alias("left"), "lang", "n", "words", "heads"
    )
    last_word = element_at("words", -1).alias("last_word")
    suffixes = previous_level.select(col("id").alias("right"), last_word, "tails")
    extended_cols = {
        "words": array_append("words", col("last_word")),
        "heads": array_append("heads", col("count")),
        "tails": array_prepend("tails", col("count")),
    }
    return materialize(
        ranked.join(prefixes, "left").join(suffixes, "right").withColumns(extended_cols)
    )


def _join_longer_phrases(level: DataFrame, next_level: DataFrame) -> DataFrame:
    """Add ``longer``, the count of the most frequent phrase that contains each phrase.

    The maximum is always reached by a phrase one word longer, so only the next level is needed.
    """
    subphrases = next_level.select(explode(array("left", "right")).alias("id"), "count")
    max_counts = subphrases.groupBy("id").agg(F.max("count").alias("longer"))
    joined = level.join(max_counts, "id", "left").fillna({"longer": 0})
    return joined.select("lang", "n", "words", "heads", "tails", "longer")
