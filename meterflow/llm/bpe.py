"""Byte-pair encoding and decoding using lookup tables of distinct words and vocabulary pieces.

Spark splits the texts into words, and each distinct word in the corpus is tokenized once. The token
ids are joined back by position in two ways. Rare words use a shuffle join, which scales to any
table size. Frequent words would skew that join, so a bounded table of them is broadcast and joined
map-side. Decoding also uses a map-side join, from ids to vocabulary pieces. A document's word list
therefore stays together, and only packed ids and rare words are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from meterflow.llm.arrays import (
    concat_blobs,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    unpack_blobs,
)
from meterflow.llm.frames import (
    document_key,
    top_rows_within_budget,
    with_projection_barrier,
    temp_column_name,
    materialize,
    text_or_empty,
    workspace,
)
from meterflow.llm.vocabulary import Vocabulary

FREQUENT_WORDS = 200_000

_MAX_FREQUENT_WORD_BYTES = 48


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize each distinct ``word`` in ``text`` with its ``count`` and packed ``ids``."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or vocabulary.tokenizer()
            yield batch.append_column(
                "ids", vocabulary.encode_words(tokenizer, batch["word"])
            )

    words = docs.select(explode(vocabulary.words(text_or_empty())).alias("word"))
    counts = words.groupBy("word").count()
    return materialize(
        counts.mapInArrow(encode_words, "word string, count long, ids binary")
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Add an ``ids`` column with the token ids that the tokenizer produces for the full ``text``.

    No special tokens are added, but those already in a text are recognised. A null or empty text
    has no ids, and no text is truncated. All rows are returned, including duplicates and rows with
    a null id; empty input gives empty output. Other columns are kept, except an existing ``ids``.

    Args:
        docs: Rows with a ``doc_id`` and a ``text``.
        vocabulary: The tokenizer.
        frequent_words: Maximum number of words to broadcast. Does not affect the result.
    """
    spark = docs.sparkSession
    id_type = vocabulary.id_type
    key_col = temp_column_name()
    partial_col = temp_column_name()
    rare_ids_col = temp_column_name()
    with workspace(spark) as persist_result:
        word_table = build_word_table(docs, vocabulary)
        short_words = word_table.where(octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
        frequent_table = top_rows_within_budget(
            short_words, col("count"), frequent_words
        ).select("word", "ids")
        frequent_broadcast = spark.sparkContext.broadcast(
            frequent_table.toArrow().combine_chunks()
        )
        rare_ids_by_doc = persist_result(
            _encode_rare_words(docs, vocabulary, word_table, frequent_table).toDF(
                key_col, rare_ids_col
            )
        )

    @arrow_udf("ids binary, gaps array<int>")
    def lookup_frequent_ids(word_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _encode_frequent_words(chunk, frequent_broadcast.value)
                for chunk in iter_chunks(word_lists)
            ]
        )

    @arrow_udf("array<int>")
    def insert_rare_ids(
        partial_ids: pa.Array, gaps: pa.Array, rare_ids: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            [partial_ids, gaps, rare_ids], ["drafts", "gaps", "fills"]
        )
        return pa.concat_arrays(
            [_fill_gaps(*chunk.columns, id_type) for chunk in iter_chunks(batch)]
        )

    text = text_or_empty()
    return (
        docs.withColumn(key_col, document_key(text))
        .withColumn(partial_col, lookup_frequent_ids(vocabulary.words(text)))
        .join(rare_ids_by_doc, key_col, "left")
        .withColumn(
            "ids",
            insert_rare_ids(col(partial_col).ids, col(partial_col).gaps, rare_ids_col),
        )
        .drop(key_col, partial_col, rare_ids_col)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` array into a ``text`` column, including special tokens.

    A null or empty array gives an empty text. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD. All rows are returned, regardless of length or duplicates. Other
    columns are kept, except an existing ``text``.
    """
    pieces_broadcast = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces())

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunks(id_lists):
            pieces = _lookup_list_items(chunk, pieces_broadcast.value).fill_null(b"")
            texts = concat_blobs(pieces, list_lengths(chunk))
            decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
            results.append(pa.array(decoded, pa.string()))
        return pa.concat_arrays(results)

    return encoded.withColumn("text", decode_ids("ids"))


def _encode_rare_words(
    docs: DataFrame,
    vocabulary: Vocabulary,
    word_table: DataFrame,
    frequent_table: DataFrame,
) -> DataFrame:
    """Return each document's key and the packed ids of its rare words, in order."""
    text = text_or_empty()
    rare_ids = materialize(
        with_projection_barrier(docs.select(document_key(text).alias("key"), "text"))
        .select("key", posexplode(vocabulary.words(text)).alias("position", "word"))
        .join(broadcast(frequent_table.select("word")), "word", "anti")
        # Partition by word so that deduplication and the join share one shuffle.
        .repartition("word")
        .distinct()
        .join(word_table, "word")
        .select("key", "position", "ids")
    )
    sorted_by_position = sort_array(collect_list(struct("position", "ids")))
    return rare_ids.repartition("key").groupBy("key").agg(sorted_by_position.ids)


def _encode_frequent_words(
    word_lists: pa.Array, frequent_table: pa.Table
) -> pa.StructArray:
    """Return each text's packed frequent-word ``ids`` and rare-word byte offsets (``gaps``)."""
    word_ids = _lookup_list_items(word_lists, frequent_table)
    n_words = list_lengths(word_lists)
    frequent_ids = word_ids.fill_null(b"")
    gap_indices = np.flatnonzero(word_ids.is_null())
    word_offsets = lengths_to_offsets(pc.binary_length(frequent_ids))
    text_offsets = lengths_to_offsets(n_words)
    n_gaps = np.diff(gap_indices.searchsorted(text_offsets))
    gap_offsets = word_offsets[gap_indices] - np.repeat(
        word_offsets[text_offsets[:-1]], n_gaps
    )
    columns = [
        concat_blobs(frequent_ids, n_words),
        to_list_array(gap_offsets.astype(np.int32), n_gaps),
    ]
    return pa.StructArray.from_arrays(columns, ["ids", "gaps"])


def _fill_gaps(
    frequent_blobs: pa.Array, gaps: pa.Array, rare_blobs: pa.Array, id_type: np.dtype
) -> pa.ListArray:
    """Unpack the ids and insert each rare word's ids at its gap offset."""
    frequent_ids, n_frequent = unpack_blobs(frequent_blobs, id_type)
    rare_ids, n_rare = unpack_blobs(rare_blobs.flatten(), id_type)
    n_gaps = list_lengths(gaps)
    positions = gaps.flatten().to_numpy() // id_type.itemsize
    positions = positions + np.repeat(lengths_to_offsets(n_frequent)[:-1], n_gaps)
    ids = np.insert(frequent_ids, np.repeat(positions, n_rare), rare_ids).astype(
        np.int32
    )
    return to_list_array(
        ids,
        n_frequent + np.diff(lengths_to_offsets(n_rare)[lengths_to_offsets(n_gaps)]),
    )


def _lookup_list_items(lists: pa.Array, lookup_table: pa.Table) -> pa.Array:
    """Left hash join the flattened list items to a key-value table, preserving order."""
    keys, values = lookup_table.columns
    return values.take(pc.index_in(lists.flatten(), keys)).combine_chunks()
