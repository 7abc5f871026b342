"""Exact Jaccard similarity self-join of documents on their word shingles.

Candidate pairs are generated from PartEnum signatures and verified on the full shingle sets.

1. Compute signatures for all documents. Most share no signature and need no further processing.
2. Deduplicate the remaining shingle sets and prune those with too many unique shingles to match.
3. Recompute signatures for the remaining sets, this time avoiding frequent shingles. Compare each
   set with its *anchor*, the most representative set that shares a signature with it. This
   connects a large cluster of near duplicates in linear time.
4. Group sets with the same anchor and comparison result into a *family*. Compare families that
   share a signature in blocks of bounded size to find all remaining matches.

Documents built from one template inevitably share boilerplate-only signatures, although few of
them are similar. Signatures are therefore assigned frequency levels, and in steps 3 and 4 a set
gets one entry, keyed by ``seat``, for each level it uses. An entry only covers candidates with
which the set shares nothing rarer, and skips those whose size rules out a match in that case.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from meterflow.llm.arrays import iter_chunks
from meterflow.llm.frames import (
    broadcast_if_small,
    document_key,
    top_rows_within_budget,
    temp_column_name,
    materialize,
    text_or_empty,
    workspace,
)
from meterflow.llm.overlaps import overlap_matrix, spanning_links
from meterflow.llm.partenum import SignatureGenerator, SimilarityConfig
from meterflow.operators.components import connected_components

BLOCK_SHINGLES = 1 << 17

_SCREENING_SPARE = 1.25
_MATCHING_SPARE = 2.5
_COMMON_FROM_HOLDERS = 16
_MAX_COMMON_SHINGLES = 500_000
_MAX_SETS_PER_BLOCK = 1024
# Bit layout of `seat`, high to low: level, a percentage that sorts representative sets first, node ID.
_PERCENT_BITS, _NODE_BITS = 7, 53


def similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ID in its component) and ``copy_of`` (the smallest ID with an identical shingle set).

    A text shorter than the shingle length produces one shingle. A null or blank text produces none
    and never matches. Texts are not truncated, and the threshold is inclusive. Duplicate rows are
    treated as exact copies. Rows with a null ID are matched normally but never supply the
    component ID. Empty input returns no rows, and extra columns are ignored.

    Args:
        docs: DataFrame with an integer ``doc_id`` and a ``text`` column.
        similarity: Shingle length and similarity threshold.
        block_shingles: Approximate number of shingles a task compares at once. Does not affect
            the result.
    """
    with workspace(docs.sparkSession) as persist_result:
        corpus = _Corpus.of(docs, similarity)
        groups = _find_components(corpus, block_shingles)
        component_ids = materialize(
            groups.groupBy("group").agg(F.min("copy_of").alias("component_id"))
        )
        labelled_sets = materialize(
            groups.join(broadcast_if_small(component_ids), "group").drop("group")
        )
        doc_id = col("key.id").alias("doc_id")
        singletons = corpus.rows.where(isnull("set_id")).select(
            doc_id, "n_shingles", doc_id, doc_id
        )
        return persist_result(
            corpus.rows.join(broadcast_if_small(labelled_sets), "set_id")
            .select(doc_id, "n_shingles", "component_id", "copy_of")
            .union(singletons)
        )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets as ``left_id`` and ``right_id``.

    Each set is identified by its smallest document ID, the ``copy_of`` column of
    :func:`similarity_components`. Edge cases are handled as described there. The pair count is
    quadratic in the size of a near-duplicate cluster, so prefer that function unless the
    individual pairs are needed.
    """
    with workspace(docs.sparkSession) as persist_result:
        corpus = _Corpus.of(docs, similarity)
        sets, signatures = _find_candidate_sets(corpus)
        members = materialize(
            _assign_anchors(sets, signatures).withColumn("is_linked", lit(False))
        )
        edges = _links(
            _tiled(members, signatures, block_shingles), similarity, np.nonzero
        )
        canonical_ids = sets.join(corpus.copies(), "set_id")
        for side in ("left", "right"):
            edges = edges.join(
                canonical_ids.selectExpr(f"node AS {side}", f"copy_of AS {side}_id"),
                side,
            )
        sorted_ids = sort_array(array("left_id", "right_id"))
        pairs = edges.dropDuplicates(["left", "right"])
        return persist_result(
            pairs.select(
                sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest ID in each component of :func:`similarity_components`.

    Null IDs sort last, and duplicate rows are reduced to one. Texts without words never match, so
    they are all kept. The input columns are returned unchanged.
    """
    key_col = temp_column_name()
    with workspace(docs.sparkSession) as persist_result:
        corpus = _Corpus.of(docs, similarity)
        grouped = corpus.rows.join(
            broadcast_if_small(_find_components(corpus, block_shingles)), "set_id"
        )
        key_counts = materialize(grouped.groupBy("group", "key").count())
        first_key = min_by("key", struct(isnull("key.id"), "key")).alias("key")
        canonical_keys = key_counts.groupBy("group").agg(first_key).select("key")
        repeated_canonical_keys, duplicate_keys = (
            broadcast_if_small(persist_result(keys.select(col("key").alias(key_col))))
            for keys in (
                key_counts.where("count > 1").join(canonical_keys, "key", "semi"),
                key_counts.join(
                    canonical_keys.withColumn("count", lit(1)), ["key", "count"], "anti"
                ),
            )
        )
    keyed_docs = docs.withColumn(key_col, document_key(text_or_empty()))
    deduplicated = keyed_docs.join(
        repeated_canonical_keys, key_col, "semi"
    ).dropDuplicates([key_col])
    return (
        keyed_docs.join(duplicate_keys, key_col, "anti")
        .union(deduplicated)
        .drop(key_col)
    )


@dataclass(frozen=True)
class _Corpus:
    """One materialized row per document: ``key``, ``n_shingles``, ``set_id`` and ``text``.

    ``set_id`` and ``text`` are null for documents that share no signature. Among documents with
    identical shingle sets, only the first in each Arrow batch retains its text.
    """

    rows: DataFrame
    similarity: SimilarityConfig

    @classmethod
    def of(cls, docs: DataFrame, similarity: SimilarityConfig) -> "_Corpus":
        # Screening key collisions only add candidates, which costs time but not accuracy.
        screening_key = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias(
            "mark"
        )
        text = text_or_empty().alias("text")
        texts = docs.select(document_key(text).alias("key"), screening_key, text)
        candidates = _find_candidate_docs(
            texts, SignatureGenerator(similarity, _SCREENING_SPARE)
        )
        flagged = texts.join(broadcast_if_small(candidates), "mark", "left")

        def fingerprint_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, set_ids, first_rows = [], [], {}
                shingle_sets = similarity.shingle_sets(batch["text"])
                for row, is_candidate in enumerate(batch["is_suspect"].to_pylist()):
                    shingles = next(shingle_sets)
                    sizes.append(len(shingles))
                    set_ids.append(None)
                    if is_candidate and len(shingles):
                        set_ids[row] = xxhash.xxh3_128_hexdigest(shingles)
                        first_rows.setdefault(set_ids[row], row)
                is_first = np.isin(np.arange(len(batch)), list(first_rows.values()))
                columns = [
                    batch["key"],
                    pa.array(sizes, pa.int64()),
                    pa.array(set_ids, pa.string()),
                    pc.if_else(is_first, batch["text"], None),
                ]
                yield pa.record_batch(columns, ["key", "n_shingles", "set_id", "text"])

        key_type = texts.schema["key"].dataType.simpleString()
        schema = f"key {key_type}, n_shingles long, set_id string, text string"
        return cls(
            materialize(flagged.mapInArrow(fingerprint_batches, schema)), similarity
        )

    def copies(self) -> DataFrame:
        """Return each ``set_id`` with its smallest document ID as ``copy_of``."""
        candidates = self.rows.where(isnotnull("set_id"))
        return candidates.groupBy("set_id").agg(F.min("key.id").alias("copy_of"))


def _find_candidate_docs(texts: DataFrame, generator: SignatureGenerator) -> DataFrame:
    """Return the screening keys (``mark``) of documents that share a signature with another."""

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, signatures in _iter_shingle_features(
            batches, generator.similarity, generator.signatures
        ):
            order = np.argsort(signatures)
            duplicates = np.flatnonzero(np.diff(signatures[order]) == 0)
            is_first = np.ones(len(order), bool)
            is_first[order[duplicates + 1]] = False
            # Emit each signature once per chunk to limit skew. Documents already matched within
            # the chunk emit their own key twice, so that it counts as a shared signature.
            matched = np.unique(
                keys[order[np.concatenate([duplicates, duplicates + 1])]]
            )
            columns = [
                np.concatenate([values[is_first], matched, matched])
                for values in (keys, signatures)
            ]
            yield pa.record_batch(columns, ["mark", "signature"])

    doc_signatures = texts.select("mark", "text").mapInArrow(
        generate_signatures, "mark long, signature long"
    )
    is_shared = count("*").over(Window.partitionBy("signature")) > 1
    flagged = doc_signatures.select("mark", is_shared.alias("is_suspect"))
    return materialize(flagged.where("is_suspect").distinct())


def _iter_shingle_features(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    extract_features: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield aligned arrays of row IDs and shingle features for each chunk of (ID, text) rows."""
    for batch in batches:
        for chunk in iter_chunks(batch):
            features = [
                extract_features(shingles)
                for shingles in similarity.shingle_sets(chunk["text"])
            ]
            row_ids = np.repeat(
                chunk[0].to_numpy(), [len(values) for values in features]
            )
            yield row_ids, np.concatenate(features).view(np.int64)


def _explode_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _iter_shingle_features(batches, similarity, np.asarray):
            yield pa.record_batch(list(columns), ["node", "shingle"])

    return sets.select("node", "text").mapInArrow(explode, "node long, shingle long")


def _compute_signatures(sets: DataFrame, generator: SignatureGenerator) -> DataFrame:
    """Return one row per ``seat`` and ``signature``, with the set's ``excess`` at that level."""

    def build_signature_rows(
        node_id: int, unique_percent: int, shingles: np.ndarray
    ) -> np.ndarray:
        signatures, levels, n_rarer = generator.graded_signatures(shingles)
        size = len(shingles)
        percents = np.maximum(-(-100 * n_rarer // size), unique_percent)
        entry_keys = (levels << _PERCENT_BITS | percents) << _NODE_BITS | node_id
        return np.array(
            [entry_keys, signatures, generator.similarity.excess(size - n_rarer, size)]
        )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                columns = (chunk[name].to_pylist() for name in ("node", "own_percent"))
                rows = map(
                    build_signature_rows,
                    *columns,
                    generator.similarity.shingle_sets(chunk["text"]),
                )
                yield pa.record_batch(
                    list(np.hstack([*rows])), ["seat", "signature", "excess"]
                )

    texts = sets.select("node", "own_percent", "text")
    return texts.mapInArrow(
        generate_signatures, "seat long, signature long, excess long"
    )


def _find_candidate_sets(corpus: _Corpus) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate sets, keyed by ``node``, and their :func:`_compute_signatures` rows."""
    similarity = corpus.similarity
    distinct_sets = (
        corpus.rows.where(isnotnull("text")).drop("key").dropDuplicates(["set_id"])
    )
    indexed_sets = materialize(
        distinct_sets.withColumn("node", monotonically_increasing_id())
    )

    frequency = col("holders")
    shingle_counts = materialize(
        _explode_shingles(indexed_sets, similarity)
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .where((frequency == 1) | (frequency >= _COMMON_FROM_HOLDERS))
        .groupBy(
            when(frequency == 1, col("node")).alias("sole_holder"),
            when(frequency > 1, col("shingle")).alias("common_shingle"),
        )
        .agg(F.sum(frequency).alias("count"))
    )
    unique_counts = shingle_counts.selectExpr(
        "sole_holder AS node", "count AS n_own"
    ).dropna()
    size = col("n_shingles")
    n_unique = coalesce("n_own", lit(0))
    sets = materialize(
        indexed_sets.join(unique_counts, "node", "left")
        .where(similarity.holds(size - n_unique, size, size - n_unique))
        .withColumn("own_percent", ceil(100 * n_unique / size))
        .drop("n_own")
    )

    common_shingles = shingle_counts.select("common_shingle", "count").dropna()
    top_shingles = top_rows_within_budget(
        common_shingles, col("count"), _MAX_COMMON_SHINGLES
    ).toArrow()
    shingles = top_shingles["common_shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    generator = SignatureGenerator(
        similarity,
        _MATCHING_SPARE,
        shingles[order],
        top_shingles["count"].to_numpy()[order],
    )
    return sets, materialize(_compute_signatures(sets, generator))


def _assign_anchors(sets: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return a set's row for each ``seat`` that may match, with its lowest candidate as ``anchor``."""
    anchors = materialize(
        signatures.groupBy("signature")
        .agg(
            F.min("seat").alias("anchor"),
            F.max("excess").alias("most"),
            count("*").alias("n"),
        )
        .where("n > 1 AND most >= 0")
        .drop("n")
    )
    assignments = (
        signatures.join(broadcast_if_small(anchors), "signature")
        .where("excess + most >= 0")
        .groupBy("seat", "excess")
        .agg(F.min("anchor").alias("anchor"))
    )
    return sets.join(assignments.withColumn("node", _extract_node_id("seat")), "node")


def _extract_node_id(entry_key_col: str) -> Column:
    return col(entry_key_col).bitwiseAND((1 << _NODE_BITS) - 1)


def _find_components(corpus: _Corpus, block_shingles: int) -> DataFrame:
    """Materialize one row per ``set_id`` with ``copy_of`` and its connected component as ``group``."""
    similarity = corpus.similarity

    @arrow_udf("boolean")
    def are_similar(texts: pa.Array, anchor_texts: pa.Array) -> pa.Array:
        matches = [
            similarity.holds(
                len(np.intersect1d(left, right, True)), len(left), len(right)
            )
            for left, right in zip(
                similarity.shingle_sets(texts), similarity.shingle_sets(anchor_texts)
            )
        ]
        return pa.array(matches, pa.bool_())

    sets, signatures = _find_candidate_sets(corpus)
    members = materialize(
        _assign_anchors(sets, signatures)
        .withColumn("anchor_node", _extract_node_id("anchor"))
        .join(
            sets.selectExpr("node AS anchor_node", "text AS anchor_text"), "anchor_node"
        )
        .withColumn("is_linked", are_similar("text", "anchor_text"))
        .drop("anchor_text")
    )
    edges = _links(
        _tiled(members, signatures, block_shingles), similarity, spanning_links
    ).union(
        members.where("is_linked AND node != anchor_node").select("node", "anchor_node")
    )
    components = connected_components(
        edges, *(col(side).cast("string") for side in edges.columns)
    )
    set_components = sets.select("set_id", col("node").cast("string")).join(
        components, "node"
    )
    return materialize(
        corpus.copies()
        .join(set_components, "set_id", "left")
        .select("set_id", "copy_of", coalesce("leader", "set_id").alias("group"))
    )


def _links(
    tiled_members: DataFrame,
    similarity: SimilarityConfig,
    select_edges: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return the edges chosen by ``select_edges`` in each block pair, with ``left`` < ``right``."""

    def compare_blocks(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        sets = list(similarity.shingle_sets(tile["text"].combine_chunks()))
        sizes = np.array([len(shingles) for shingles in sets])
        left, right = (np.flatnonzero(tile[side]) for side in ("is_left", "is_right"))
        if not len(left) or not len(right):
            return pa.table({"left": nodes[:0], "right": nodes[:0]})
        overlaps = overlap_matrix(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        is_match = similarity.holds(overlaps, sizes[left, None], sizes[right])
        if np.array_equal(left, right):
            is_match &= left[:, None] < right
        rows, columns = select_edges(is_match)
        endpoints = nodes[left[rows]], nodes[right[columns]]
        return pa.table(
            {"left": np.minimum(*endpoints), "right": np.maximum(*endpoints)}
        )

    return tiled_members.groupBy("left", "right").applyInArrow(
        compare_blocks, "left long, right long"
    )


def _tiled(members: DataFrame, signatures: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each member's ``node`` and ``text`` to every tile (block pair) that includes its block."""
    # Separate unmatched sets with negative excess, since they cannot match each other.
    has_deficit = (~col("is_linked") & (col("excess") < 0)).alias("is_needy")
    members = members.withColumn("family", struct("anchor", "is_linked", has_deficit))
    load = F.sum(col("n_shingles") / block_shingles + 1 / _MAX_SETS_PER_BLOCK)
    n_blocks = least(ceil(load), count("*")).alias("n_blocks")
    family_stats = materialize(
        members.groupBy("family").agg(n_blocks, F.max("excess").alias("most"))
    )
    members_with_stats = members.join(broadcast_if_small(family_stats), "family")
    tiles = _candidate_block_pairs(members_with_stats, signatures)
    tiles_by_block = tiles.withColumn(
        "block", F.explode(array_distinct(array("left", "right")))
    )
    block = _block_key(col("family"), pmod(xxhash64("set_id"), "n_blocks"))
    return (
        members_with_stats.select(block.alias("block"), "node", "text")
        .join(broadcast_if_small(tiles_by_block), "block")
        .withColumns(
            {f"is_{side}": col("block") == col(side) for side in tiles.columns}
        )
    )


def _candidate_block_pairs(
    members_with_stats: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return the (``left``, ``right``) block pairs whose families share a signature.

    A family that matches its anchor is already connected, so it is not paired with itself.
    """
    families = members_with_stats.select(
        "seat", struct("family", "n_blocks", "most").alias("kin")
    )
    signature_counts = (
        signatures.join(families, "seat").groupBy("signature", "kin").count()
    )
    self_pairs = signature_counts.where(
        "count > 1 AND NOT kin.family.is_linked"
    ).select("kin", "kin")
    cross_pairs = signature_counts.join(
        signature_counts.selectExpr("signature", "kin AS other"), "signature"
    )
    pairs = cross_pairs.where("kin < other").select("kin", "other").union(self_pairs)
    pairs = pairs.where("kin.most + other.most >= 0").distinct()
    for side, family_col in (("left", "kin"), ("right", "other")):
        block_numbers = sequence(lit(0), col(family_col).n_blocks - 1)
        pairs = pairs.withColumn("number", F.explode(block_numbers))
        pairs = pairs.withColumn(
            side, _block_key(col(family_col).family, col("number"))
        )
    return materialize(pairs.where("left <= right").select("left", "right"))


def _block_key(family: Column, number: Column) -> Column:
    return struct(family.alias("family"), number.alias("number"))
