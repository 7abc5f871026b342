"""Check product quantization against a pure-Python k-means reference."""

import math
from hashlib import sha256

import numpy as np
import pytest

from meterflow.llm.vector_codes import Codebooks, Dictionaries, decode, encode, train
from tests.llm.support import collect_dicts, table, with_conflicting_columns

SCHEMA = "vec_id long, vector array<double>"


def distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right, strict=True))


def nearest(part, codebook):
    return min(
        (distance(part, centroid), index) for index, centroid in enumerate(codebook)
    )


def brute_force(rows, n_parts=8, n_entries=16, rounds=6):
    """Return the reference codebooks and each vector's code and squared reconstruction error."""
    valid_rows = sorted(
        (vec_id is None, vec_id, vector)
        for vec_id, vector in rows
        if vector is not None
    )
    subvector_dim = max(
        1, math.ceil(max(len(vector) for *_, vector in valid_rows) / n_parts)
    )

    def split_vector(vector):
        padded = [*map(int, vector), *[0] * n_parts * subvector_dim]
        return [
            padded[i * subvector_dim : (i + 1) * subvector_dim] for i in range(n_parts)
        ]

    codebooks = []
    for subvectors in zip(*(split_vector(vector) for *_, vector in valid_rows)):
        codebook = list(subvectors[:n_entries])
        for _ in range(rounds):
            cluster_ids = [nearest(subvector, codebook)[1] for subvector in subvectors]
            for cluster_id in set(cluster_ids):
                members = [
                    subvector
                    for subvector, label in zip(subvectors, cluster_ids)
                    if label == cluster_id
                ]
                codebook[cluster_id] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codebooks.append(codebook)
    results = {}
    for *_, vector in valid_rows:
        errors, cluster_ids = zip(*map(nearest, split_vector(vector), codebooks))
        results[tuple(vector)] = bytes(cluster_ids), sum(errors)
    return codebooks, results


def assert_equals_brute_force(vectors_df, rows, block_numbers=1 << 20, **train_kwargs):
    expected_codebooks, expected_by_vector = brute_force(rows, **train_kwargs)
    codebooks = train(vectors_df, block_numbers=block_numbers, **train_kwargs)
    assert codebooks.entries.tolist() == expected_codebooks
    results = collect_dicts(encode(vectors_df, codebooks, block_numbers))
    assert len(results) == len(rows)
    for row in results:
        expected = (
            (None, None)
            if row["vector"] is None
            else expected_by_vector[tuple(row["vector"])]
        )
        assert (row["code"], row["error"]) == expected
    return codebooks


@pytest.mark.parametrize("spread, block_numbers", [(3, 300), (3000, 1 << 20)])
def test_quantization_matches_brute_force(spark, spread, block_numbers):
    points = (
        np.random.default_rng(spread).integers(-spread, spread, (400, 24)).astype(float)
    )
    points[::3] = points[0]
    rows = list(zip(range(300, -100, -1), points.tolist()))
    codebooks = assert_equals_brute_force(
        table(spark, SCHEMA, rows), rows, block_numbers
    )
    serialized = ",".join(
        str(x)
        for codebook in brute_force(rows)[0]
        for centroid in codebook
        for x in centroid
    )
    assert codebooks.sha256() == sha256(serialized.encode()).hexdigest()


def test_edge_case_rows_and_fewer_rows_than_centroids(spark):
    rows = [
        (1, [2, 3, 9]),
        (1, [2, 3, 9]),
        (1, [-7]),
        (2, []),
        (None, [5] * 3001),
        (0, None),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, SCHEMA, rows), "code", "error", "part"
    )
    codebooks = assert_equals_brute_force(vectors_df, rows, n_parts=2, rounds=2)
    assert codebooks.entries.shape == (2, 5, 1501)
    assert {row["part"] for row in collect_dicts(encode(vectors_df, codebooks))} == {
        "mine"
    }
    with pytest.raises(Exception, match="more than the codebooks'"):
        encode(table(spark, SCHEMA, [(1, [1] * 3003)]), codebooks).collect()


def test_large_components_are_exact_and_fail_only_if_result_overflows(spark):
    rows = [
        (0, [1, 2]),
        (1, [9, 4]),
        (2, [3e38, -4e18]),
        (3, [3e38, 7]),
        (4, [2, -4e18]),
    ]
    vectors_df = table(spark, SCHEMA, rows)
    codebooks = assert_equals_brute_force(
        vectors_df, rows, n_parts=2, n_entries=2, rounds=3
    )
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        encode(table(spark, SCHEMA, [(5, [1e10, 0])]), codebooks).collect()


def test_error_equals_squared_distance_to_decoded_vector(spark):
    points = np.random.default_rng(5).integers(-99, 99, (60, 8)).astype(float).tolist()
    vectors_df = table(spark, SCHEMA, enumerate([*points, None]))
    codebooks = train(vectors_df, n_parts=4, n_entries=5, rounds=1)
    for row in collect_dicts(decode(encode(vectors_df, codebooks), codebooks)):
        assert row["error"] == (
            row["vector"] and distance(row["vector"], points[row["vec_id"]])
        )


def test_dictionary_encoding_deduplicates_values_per_dimension():
    rows = np.array([[7, 7], [-1, 7], [7, 2], [7, 7]])
    values, dimensions, codes = Dictionaries.of(rows)
    assert (values.tolist(), dimensions.tolist()) == ([-1, 7, 2, 7], [0, 0, 1, 1])
    assert np.array_equal(values[codes].T, rows)


def test_empty_table(spark):
    empty_df = table(spark, SCHEMA, [])
    codebooks = train(empty_df)
    assert encode(empty_df, codebooks).count() == 0
    assert encode(table(spark, SCHEMA, [(1, [1])]), codebooks).first().code is None


def test_codebooks_round_trip_and_load_rejects_checksum_mismatch(spark, tmp_path):
    rows = [(i, [float(i), -(2.0**70), i % 3 * 5.0]) for i in range(9)]
    vectors_df = table(spark, SCHEMA, rows)
    codebook_dir = str(tmp_path)
    for training_df in (vectors_df.limit(0), vectors_df):
        codebooks = train(training_df, n_parts=2, n_entries=3, rounds=1)
        digest = codebooks.save(spark, codebook_dir)
        assert codebooks.save(spark, codebook_dir) == digest
        loaded = Codebooks.load(spark, codebook_dir, digest)
        assert np.array_equal(loaded.entries, codebooks.entries)
    assert collect_dicts(encode(vectors_df, loaded)) == collect_dicts(
        encode(vectors_df, codebooks)
    )

    (tmp_path / "other.json").write_text((tmp_path / f"{digest}.json").read_text())
    with pytest.raises(ValueError, match="altered"):
        Codebooks.load(spark, codebook_dir, "other")
