"""Tests for the Jaccard similarity join, using brute-force pairwise comparison as the reference."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import frames, jaccard
from meterflow.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from meterflow.llm.partenum import SignatureGenerator, SimilarityConfig
from tests.llm.support import (
    collect_by_id,
    make_documents,
    collect_dicts,
    table,
    with_conflicting_columns,
    words,
)


def shingles(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_similar_pairs(texts, width=5, percent=80):
    shingle_sets = [shingles(text, width) for text in texts]
    return {
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    }


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts():
    """Generate duplicates, near-threshold clusters, transitive chains and shared-passage texts."""
    rng = Random(1)
    shared_passage = words(rng, 70)
    texts = []
    for size in (6, 9, 14, 30, 60, 120, 400):
        base = words(rng, size)
        for _ in range(30):
            variant = base + words(rng, rng.randint(0, size // 6))
            for _ in range(rng.randint(0, size // 40 + 1)):
                variant[rng.randrange(len(variant))] = rng.choice(["x", "y"])
            texts.append(variant)
    chain_words = words(rng, 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        shared_passage + words(rng, rng.choice([3, 8, 9, 12, 40, 90]))
        for _ in range(70)
    ]
    # Pairs of templated pages that need both the template and their body to reach the threshold.
    for body in (words(rng, rng.randint(2, 30)) for _ in range(25)):
        texts += [
            shared_passage + body + words(rng, rng.randint(0, 12)) for _ in range(2)
        ]
    texts += [words(rng, rng.randint(1, 80)) for _ in range(40)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([50, 80, 95, 100]),
    st.integers(0, 99),
)
def test_sets_at_threshold_share_a_signature(n_shared, split_fraction, percent, seed):
    rng = np.random.default_rng(seed)
    n_different = n_shared * 100 // percent - n_shared
    hashes = rng.integers(0, 2**64, n_shared + n_different, np.uint64)
    split = int(n_different * split_fraction)
    frequent_hashes = np.sort(hashes[rng.random(len(hashes)) < 0.5])
    for generator in (
        SignatureGenerator(SimilarityConfig(5, percent), 1.0),
        SignatureGenerator(
            SimilarityConfig(5, percent),
            2.5,
            frequent_hashes,
            rng.integers(2, 999, len(frequent_hashes)),
        ),
    ):
        left, right = (
            generator.signatures(np.sort(s))
            for s in (hashes[split:], hashes[: split + n_shared])
        )
        assert len(np.intersect1d(left, right))
        excesses = []
        for shingle_set in (hashes[split:], hashes[: split + n_shared]):
            signatures, _, n_rarer = generator.graded_signatures(np.sort(shingle_set))
            excess = generator.similarity.excess(
                len(shingle_set) - n_rarer, len(shingle_set)
            )
            excesses.append(dict(zip(signatures, excess)))
        left, right = excesses
        assert any(
            left[signature] + right[signature] >= 0
            for signature in left.keys() & right.keys()
        )


def test_unrelated_sets_share_no_signature():
    rng, config = Random(2), SimilarityConfig()
    texts = [f"{i} {' '.join(words(rng, rng.randint(1, 200)))}" for i in range(500)]
    shingle_sets = config.shingle_sets(pa.array(texts))
    signatures = np.concatenate(
        [SignatureGenerator(config, 1.25).signatures(s) for s in shingle_sets]
    )
    assert len(set(signatures)) == len(signatures)


@pytest.mark.parametrize(
    "width, percent, block, broadcast", [(5, 80, 300, 0), (2, 60, 9999, 999)]
)
def test_components_match_brute_force(
    spark, monkeypatch, width, percent, block, broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast)
    texts = make_near_duplicate_texts()
    rows_by_id = collect_by_id(
        similarity_components(
            make_documents(spark, texts), SimilarityConfig(width, percent), block
        )
    )
    expected = label_connected_components(
        len(texts), find_similar_pairs(texts, width, percent)
    )
    assert [
        rows_by_id[doc_id]["component_id"] for doc_id in range(len(texts))
    ] == expected
    assert all(
        rows_by_id[doc_id]["n_shingles"] == len(shingles(text, width))
        for doc_id, text in enumerate(texts)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text) for text in texts]
    expected = [
        pair
        for pair in find_similar_pairs(texts)
        if all(shingle_sets.index(shingle_sets[i]) == i for i in pair)
    ]
    actual = similar_pairs(make_documents(spark, texts), block_shingles=500).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("n_groups, group_size", [(500, 2), (2000, 2), (150, 25)])
def test_avoids_all_pairs_comparison_for_templated_pages(
    spark, monkeypatch, n_groups, group_size
):
    rng = Random(7)
    shuffle_row_counts = []
    original_tiled = jaccard._tiled
    template = [f"t{i}" for i in range(340)]

    def tiled_spy(*args):
        tiled_df = original_tiled(*args)
        shuffle_row_counts.append(tiled_df.count())
        return tiled_df

    # Pages in different groups are 74% similar. The two shorter pages match only each other.
    pages = [template + [f"{letter}{i}" for i in range(35)] for letter in "ab"]
    expected = [0, 0]
    for group_id in range(n_groups):
        page = template + [f"{group_id}-{i}" for i in range(60)]
        expected += [len(pages)] * group_size
        for i in rng.sample(range(len(page)), group_size):
            pages.append([*page[:i], f"edit{len(pages)}", *page[i + 1 :]])
    monkeypatch.setattr(jaccard, "_tiled", tiled_spy)
    rows_by_id = collect_by_id(
        similarity_components(make_documents(spark, map(" ".join, pages)))
    )
    assert [
        rows_by_id[doc_id]["component_id"] for doc_id in range(len(pages))
    ] == expected
    assert shuffle_row_counts[0] <= 3 * len(pages)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two words"),
    (5, "two\n WORDS "),
    (6, "two\xa0words"),
    (7, "a b c d e f g h"),
    (8, "a b c d e f g h i"),
    (9, "a b c d e f g h i j k"),
    (None, "a b c d e f g h"),
    (None, "nameless"),
    (10, "É"),
    (10, "É"),
    (11, "é"),
    (12, " ".join(map(str, range(60_000)))),
    (13, " ".join(map(str, range(5000, 65_000)))),
]


def test_assigns_components_to_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", EDGE_CASE_ROWS), "mark", "key", "node"
    )
    assert Counter(map(tuple, similarity_components(docs_df).collect())) == Counter(
        [(doc_id, 0, doc_id, doc_id) for doc_id in (1, 2, 3)]
        + [(4, 1, 4, 4), (5, 1, 4, 4), (6, 1, 6, 6)]
        # A Jaccard similarity of 4/5 is exactly at the threshold; 5/7 is below it.
        + [
            (7, 4, 7, 7),
            (8, 5, 7, 8),
            (9, 7, 9, 9),
            (None, 4, 7, 7),
            (None, 1, None, None),
        ]
        + [(10, 1, 10, 10), (10, 1, 10, 10), (11, 1, 11, 11)]
        + [(12, 59_996, 12, 12), (13, 59_996, 12, 13)]
    )


def test_deduplication_keeps_one_row_per_component(spark):
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", EDGE_CASE_ROWS),
        "key",
        "count",
        "group",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    rows = collect_dicts(deduplicated_df)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        [1, 2, 3, 4, 6, 7, 9, None, 10, 11, 12]
    )
    assert {row["key"] for row in rows} == {"mine"}


def test_handles_empty_input(spark):
    assert similarity_components(make_documents(spark, [])).count() == 0
