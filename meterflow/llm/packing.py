"""Pack documents into training windows that each mix the sources in configured proportions.

Each source is a queue of documents in pseudo-random order, and deficit round-robin assigns their
tokens to windows. Scheduling uses only token counts, and the work per task is bounded regardless
of the size and number of sources. Token ids are joined in once the layout is complete.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterflow.llm.arrays import (
    pack_blobs,
    concat_blobs,
    list_lengths,
    list_parent_indices,
    iter_chunks,
)
from meterflow.llm.frames import valid_text, workspace
from meterflow.llm.mixing import TOKENS_PER_TASK, assign_windows
from meterflow.llm.splitting import WordSplitter
from meterflow.llm.vocabulary import Vocabulary
from meterflow.sources.literals import dataframe_from_rows

WINDOW = 2048
END_ID = 1

_WORD_CACHE_SIZE = 300_000
# Every lookup scans the whole word cache, so use large chunks to amortize the cost.
_TEXT_MEGABYTES = 12
# New cache entries are backdated by this many lookups, so one-off words are evicted sooner.
_NEW_ENTRY_AGE = 16
_PLACEMENT_COLUMNS = "start", "length", "sequence_id", "offset"


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    mixture: Mapping[str, float] | None = None,
    window: int = WINDOW,
    end_id: int = END_ID,
    seed: int = 0,
    tokens_per_task: int = TOKENS_PER_TASK,
) -> DataFrame:
    """Split documents into pieces that fill windows without gaps. Only the last may be partial.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, its ``start`` in the document
    and ``length``, its window's ``sequence_id`` and its ``offset`` in that window, and its ``ids``
    as little-endian unsigned 32-bit integers. Every token belongs to exactly one piece, and the
    layout does not depend on how the input is partitioned.

    Null or empty text yields only the end id, and long text spans multiple windows. Duplicate rows
    and rows with a null id are each treated as a separate document. Invalid UTF-8 bytes are
    replaced with U+FFFD. Empty input returns no rows, and extra columns are ignored.

    Args:
        docs: A DataFrame with ``doc_id``, ``text`` and ``source`` columns.
        vocabulary: The vocabulary used for tokenization.
        mixture: The weight of each source, applied in every window until a source is exhausted.
            By default, sources are weighted by token count. Unlisted sources are also weighted by
            token count, and are scheduled after the listed ones. Null counts as its own source.
            More sources mean shorter pieces, so merge those whose proportions do not matter.
        window: Tokens per window.
        end_id: The token id appended to each document.
        seed: Random seed for the document order within each queue.
        tokens_per_task: Approximate number of tokens processed at once. Does not affect the result.
    """
    if window < 1 or any(weight < 0 for weight in (mixture or {}).values()):
        raise ValueError("a window must hold a token, and no weight may be negative")
    spark = docs.sparkSession
    with workspace(spark) as persist:
        tokenized_docs = persist(_tokenize(docs, vocabulary, end_id, seed))
        documents = tokenized_docs.select("row", "doc_tokens", "lot", _queue_id(seed))
        layout = assign_windows(
            documents,
            _queue_weights(spark, mixture or {}, seed),
            window,
            tokens_per_task,
        )
        sorted_placements = sort_array(collect_list(struct(*_PLACEMENT_COLUMNS)))
        placements = persist(
            layout.repartition("row")
            .groupBy("row")
            .agg(sorted_placements.alias("places"))
        )
    return _with_token_ids(placements, tokenized_docs, vocabulary.id_type)


def assemble_windows(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        sorted_pieces.ids, lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_pieces["length"].alias("lengths")
    )


class _CachingEncoder:
    """Encodes text, keeping the token ids of recently used words in a bounded cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = vocabulary.tokenizer()
        self._splitter = WordSplitter(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._last_met = np.empty(0, np.int64)
        self._calls = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        word_lists = self._splitter.words(texts)
        return concat_blobs(
            self._ids_of(word_lists.flatten()), list_lengths(word_lists)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        n_cached = len(self._words)
        indices = dict_encoded.indices[n_cached:]
        new_ids = self._vocabulary.encode_words(
            self._tokenizer, dict_encoded.dictionary[n_cached:]
        )
        ids = pa.concat_arrays([self._ids, new_ids])

        self._calls += 1
        last_used = np.append(self._last_met, np.zeros(len(new_ids), np.int64))
        last_used[indices.to_numpy()] = self._calls
        last_used[n_cached:] -= _NEW_ENTRY_AGE
        retained_indices = np.argsort(last_used, kind="stable")[-_WORD_CACHE_SIZE:]
        self._words, self._ids = dict_encoded.dictionary.take(
            retained_indices
        ), ids.take(retained_indices)
        self._last_met = last_used[retained_indices]
        return ids.take(indices)


def _tokenize(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, seed: int
) -> DataFrame:
    """Return packed ``ids``, ``doc_tokens``, a random sort key ``lot`` and a unique ``row`` id."""
    # Python workers reuse their copy of a broadcast value across tasks, so it can cache the encoder.
    worker_state = docs.sparkSession.sparkContext.broadcast({})

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        state = worker_state.value
        encoder = state["encoder"] = state.get("encoder") or _CachingEncoder(vocabulary)
        return pa.concat_arrays(
            [encoder.encode(chunk) for chunk in iter_chunks(texts, _TEXT_MEGABYTES)]
        )

    end_token = lit(np.array([end_id], vocabulary.id_type).tobytes())
    ids = concat(encode(valid_text()), end_token).alias("ids")
    return docs.select("doc_id", col("source").cast("string"), ids).select(
        "*",
        (length("ids") / vocabulary.id_type.itemsize).cast("long").alias("doc_tokens"),
        xxhash64(lit(seed), "doc_id", "ids").alias("lot"),
        monotonically_increasing_id().alias("row"),
    )


def _queue_id(seed: int) -> Column:
    return xxhash64(lit(seed), "source").alias("queue")


def _queue_weights(
    spark: SparkSession, mixture: Mapping[str, float], seed: int
) -> dict[int, float]:
    """Return the positive source weights, keyed by queue id."""
    source_weights = [
        (source, float(weight)) for source, weight in mixture.items() if weight
    ]
    weights_df = dataframe_from_rows(
        spark, source_weights, StructType.fromDDL("source string, weight double")
    )
    return dict(weights_df.select(_queue_id(seed), "weight").collect())


def _with_token_ids(
    placements: DataFrame, tokenized_docs: DataFrame, id_type: np.dtype
) -> DataFrame:
    """Join documents to their placements and split their token ids into one row per piece.

    A document's pieces must cover its ids in order, without gaps or overlaps.
    """
    joined = tokenized_docs.join(placements, "row").select(
        "doc_id", "source", "doc_tokens", "places", "ids"
    )
    schema = joined.select(*joined.columns[:3], inline("places"), "ids").schema

    def explode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                doc_indices = list_parent_indices(chunk["places"])
                documents = chunk.drop_columns(["places", "ids"]).take(doc_indices)
                pieces = chunk["places"].flatten()
                ids = np.frombuffer(b"".join(chunk["ids"].to_pylist()), id_type).astype(
                    "<u4"
                )
                piece_ids = pack_blobs(ids, pieces.field("length").to_numpy())
                columns = [*documents.columns, *pieces.flatten(), piece_ids]
                yield pa.record_batch(columns, schema.names)

    return joined.mapInArrow(explode_pieces, schema)
