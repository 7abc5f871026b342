"""Tests of phrase mining against a brute-force Python implementation."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, replace

from meterflow.llm import tiles
from meterflow.llm.collocations import (
    top_n_per_language,
    collocations,
    frequent_phrases,
)
from tests.llm.support import table, with_conflicting_columns

SCHEMA = "text string, lang string"


def brute_force(rows, min_count, max_words=5, absorb_percent=100, top=2000):
    counts = Counter()
    for text, lang in rows:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", clause)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[start:] for start in range(size)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    word_totals = Counter()
    subsumed = set()
    rows_by_lang = {}
    for (lang, words), count in counts.items():
        word_totals[lang] += count * (len(words) == 1)
        subphrases = {words[i:j] for j in range(len(words) + 1) for i in range(j)} - {
            words
        }
        for subphrase in subphrases if count >= min_count else ():
            if 100 * count >= absorb_percent * counts[lang, subphrase]:
                subsumed.add((lang, subphrase))
    for (lang, words), count in counts.items():
        if len(words) > 1 and count >= min_count and (lang, words) not in subsumed:
            n, split_points = word_totals[lang], range(1, len(words))
            split_counts = [
                (counts[lang, words[:i]], counts[lang, words[i:]]) for i in split_points
            ]
            scores = [
                1000 * count * n // (prefix_count * suffix_count)
                for prefix_count, suffix_count in split_counts
            ]
            row = (
                b" ".join(words),
                count,
                *split_counts[scores.index(min(scores))],
                n,
                min(scores),
            )
            rows_by_lang.setdefault(lang, []).append(row)
    return sorted(
        (lang, rank, phrase.decode(), *stats)
        for lang, lang_rows in rows_by_lang.items()
        for rank, (phrase, *stats) in enumerate(
            sorted(lang_rows, key=lambda row: (-row[-1], -row[1], row[0]))[:top],
            start=1,
        )
    )


def collect_ranked_phrases(phrases, absorb_percent=100, top=2000):
    ranked_df = top_n_per_language(collocations(phrases, absorb_percent), top)
    return sorted(map(tuple, ranked_df.collect()))


def corpus():
    """Generate a corpus with fixed phrases, every separator and skewed word frequencies.

    The vocabulary spans several tiles.
    """
    rng = Random(21)
    words = ["The", "the", "É", "é", "ｚ", "😀", "a\xa0b", *map(str, range(2500))]
    words[10:10] = [
        "new york",
        "new york times",
        "once upon a time there was",
        "la la la la",
    ]
    weights = [1 / (rank + 3) for rank in range(len(words))]
    separators = [*" " * 40, "  ", "\t", *".,;:!?\n\x0b\x0c\r", " . "]

    def generate_text():
        sampled_words = rng.choices(words, weights, k=rng.randint(0, 400))
        return "".join(word + rng.choice(separators) for word in sampled_words)

    return [
        (generate_text(), rng.choice(["aa", "aa", "b b", "", None, "und"]))
        for _ in range(300)
    ]


@pytest.mark.parametrize("broadcast_entries", [40, 1_000_000])
def test_results_match_brute_force(spark, broadcast_entries):
    rows = corpus()
    phrases = frequent_phrases(
        table(spark, SCHEMA, rows), 3, broadcast_entries=broadcast_entries
    )
    assert collect_ranked_phrases(phrases) == brute_force(rows, 3)
    assert collect_ranked_phrases(phrases, 60, top=25) == brute_force(
        rows, 3, absorb_percent=60, top=25
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [(None, "aa"), ("", None), (" . ", "aa"), ("x", "aa"), ("x", "aa")]
    rows += [("la " * 300_000, "aa"), *[(f"{'w' * 50_000} �", "bb")] * 2]
    docs = with_conflicting_columns(
        table(spark, SCHEMA, rows), "key", "count", "ids", "document", "n"
    )
    # Deliberately inject invalid UTF-8.
    corrupted_text = replace("text", lit("�"), lit(b"\xff").cast("string"))
    phrases = frequent_phrases(docs.withColumn("text", corrupted_text), 2, max_words=3)
    assert collect_ranked_phrases(phrases) == brute_force(rows, 2, max_words=3)


def test_empty_table(spark):
    assert (
        collect_ranked_phrases(frequent_phrases(table(spark, SCHEMA, []), max_words=3))
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    n = 30_000_000_000_007
    phrase_count = 9_999_999_967
    prefix_count = 500_000_000_023
    suffix_count = 700_000_000_009
    schema = """lang string, n long, words array<string>, heads array<long>, tails array<long>,
        longer long"""
    rows = [
        (
            "aa",
            n,
            [*"xy"],
            [prefix_count, phrase_count],
            [phrase_count, suffix_count],
            0,
        ),
        ("bb", n, [*"xy"], [3, 3], [3, 7], 0),
    ]
    scores = dict(
        collocations(table(spark, schema, rows)).select("lang", "score").collect()
    )
    assert scores == {
        "aa": 1000 * phrase_count * n // (prefix_count * suffix_count),
        "bb": 1000 * n // 7,
    }


@pytest.mark.parametrize("dense_from", [300, 3000, 10**9])
def test_dense_and_sparse_tiles_produce_same_counts(dense_from):
    rng = np.random.default_rng(2)
    left, right = rng.zipf(1.1, (2, 20_000)) % tiles.MAX_IDS
    for weights in (None, rng.integers(1, 1 << 36, len(left))):
        expected = Counter()
        for i, pair in enumerate(zip(left, right)):
            expected[pair] += 1 if weights is None else weights[i]
        addresses, counts = tiles.sum_weights_by_address(
            tiles.encode_pair_addresses(left, right), weights, dense_from
        )
        assert len(addresses) == len(expected)
        assert (
            dict(zip(zip(*tiles.decode_pair_addresses(addresses)), counts)) == expected
        )


def test_tile_counts_accumulate_across_batches(sliced):
    ids = np.array([0, 1, 0, 5000, tiles.GAP], tiles.ID_TYPE).tobytes()
    sequences = sliced.range(6000, numPartitions=2).select(lit(ids).alias("ids"))
    pair_counts = tiles.frequent_pairs(sequences, 6000).select("left", "right", "count")
    assert sorted(map(tuple, pair_counts.collect())) == [
        (0, 1, 6000),
        (0, 5000, 6000),
        (1, 0, 6000),
    ]
