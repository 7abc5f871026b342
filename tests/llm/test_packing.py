"""Tests that sequence packing preserves all tokens, leaves no gaps and respects mixture weights."""

from collections import Counter, deque
from itertools import batched, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from meterflow.llm.mixing import TOKEN_COST, assign_windows
from meterflow.llm.packing import END_ID, pack, assemble_windows
from tests.llm.support import (
    generate_paragraph,
    collect_dicts,
    table,
    with_conflicting_columns,
)
from tests.support import group_by_key, records

SCHEMA = "doc_id long, text string, source string"


def corpus():
    rng = Random(5)
    sources = ["web"] * 6 + ["books"] * 3 + ["code", None]
    rows = [
        (doc_id, generate_paragraph(rng, rng.randint(1, 9)), rng.choice(sources))
        for doc_id in range(200)
    ]
    return rows + [
        (200, None, "web"),
        (201, "", "code"),
        (202, generate_paragraph(rng, 900), "web"),
    ]


def unpack_token_ids(segments):
    return np.frombuffer(
        b"".join(segment["ids"] for segment in segments), "<u4"
    ).tolist()


def assert_contiguous(segments, offset_col):
    ends = np.cumsum([segment["length"] for segment in segments]).tolist()
    assert [segment[offset_col] for segment in segments] == [0, *ends[:-1]]


def test_segments_reassemble_into_documents_and_windows(spark, vocabulary, tokenizer):
    rows = corpus()
    packed_df = pack(
        table(spark, SCHEMA, rows), vocabulary, window=256, tokens_per_task=1800
    )
    by_document = group_by_key(records(packed_df, "doc_id", "start"), "doc_id")
    for doc_id, text, _ in rows:
        expected_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_ID,
        ]
        assert unpack_token_ids(by_document[doc_id]) == expected_ids
        assert {segment["doc_tokens"] for segment in by_document[doc_id]} == {
            len(expected_ids)
        }
        assert_contiguous(by_document[doc_id], "start")

    by_window = group_by_key(records(packed_df, "sequence_id", "offset"), "sequence_id")
    windows = records(assemble_windows(packed_df), "sequence_id")
    assert [sum(row["lengths"]) for row in windows[:-1]] == [256] * (len(windows) - 1)
    for sequence_id, row in enumerate(windows):
        assert_contiguous(by_window[sequence_id], "offset")
        assert unpack_token_ids([row]) == unpack_token_ids(by_window[sequence_id])


def test_windows_match_mixture_weights_until_a_source_is_exhausted(spark, vocabulary):
    mixture = {"web": 0.5, "books": 0.33, "code": 0.17}
    packed_df = pack(
        table(spark, SCHEMA, corpus()), vocabulary, mixture, 250, tokens_per_task=1250
    )
    segments = records(packed_df, "sequence_id", "offset")
    last_window_by_source = {
        segment["source"]: segment["sequence_id"] for segment in segments
    }
    n_mixed_windows = min(last_window_by_source[source] for source in mixture)
    cumulative_counts = Counter()
    assert n_mixed_windows > 20
    for sequence_id in range(n_mixed_windows):
        token_counts = Counter()
        for segment in group_by_key(segments, "sequence_id")[sequence_id]:
            token_counts[segment["source"]] += segment["length"]
        cumulative_counts += token_counts
        for source, weight in mixture.items():
            assert abs(token_counts[source] - 250 * weight) <= 2
            assert (
                abs(cumulative_counts[source] - 250 * weight * (sequence_id + 1)) <= 2
            )
    first_null_source_window = next(
        segment["sequence_id"] for segment in segments if segment["source"] is None
    )
    assert first_null_source_window >= max(
        last_window_by_source[source] for source in mixture
    )


def test_output_is_independent_of_partitioning(spark, vocabulary):
    docs_df = table(spark, SCHEMA, corpus())
    single_partition_df = pack(
        docs_df.coalesce(1), vocabulary, window=100, tokens_per_task=1_000_000
    )
    multi_partition_df = pack(
        docs_df.repartition(7), vocabulary, window=100, tokens_per_task=300
    )
    assert records(single_partition_df, "doc_id", "start") == records(
        multi_partition_df, "doc_id", "start"
    )


def reference_round_robin(documents, weights, window):
    """Yield the expected segments by running deficit round robin one token at a time.

    Queues with explicit weights are drained first, then the rest in proportion to their size.
    """
    queues, stream = {}, []
    for row_id, n_tokens, queue_id, sort_key in sorted(
        documents, key=lambda doc: (*doc[2:], doc[0])
    ):
        queues.setdefault(queue_id, deque()).extend(
            (queue_id, sort_key, row_id, i) for i in range(n_tokens)
        )
    deficits = {queue_id: queue_id % TOKEN_COST for queue_id in queues}
    for phase_weights in (
        {queue_id: weights[queue_id] for queue_id in queues if queue_id in weights},
        {
            queue_id: len(tokens)
            for queue_id, tokens in queues.items()
            if queue_id not in weights
        },
    ):
        quanta = {
            queue_id: weight * TOKEN_COST // sum(phase_weights.values())
            for queue_id, weight in phase_weights.items()
        }
        while any(queues[queue_id] for queue_id in quanta):
            for queue_id, quantum in quanta.items():
                deficits[queue_id] += quantum
                if deficits[queue_id] >= TOKEN_COST and queues[queue_id]:
                    deficits[queue_id] -= TOKEN_COST
                    stream.append(queues[queue_id].popleft())
    for sequence_id, tokens in enumerate(batched(stream, window)):
        for row_id, run in groupby(
            enumerate(sorted(tokens)), key=lambda indexed_token: indexed_token[1][2]
        ):
            (offset, (*_, start)), *rest = run
            yield row_id, start, 1 + len(rest), sequence_id, offset


@pytest.mark.parametrize(
    "n_queues, n_weighted, window, per_task",
    [(5, 3, 16, 7), (90, 0, 50, 333), (9, 9, 1, 99)],
)
def test_segments_match_reference_round_robin(
    sliced, n_queues, n_weighted, window, per_task
):
    rng = Random(n_queues)
    queue_ids = [rng.getrandbits(64) - 2**63 for _ in range(n_queues)]
    weights = {
        queue_id: rng.choice([1, 2, 7, 60]) for queue_id in [*queue_ids[:n_weighted], 0]
    }
    documents = [
        (
            row_id,
            rng.choice([1, 3, 20, 150]),
            rng.choice(queue_ids),
            rng.randrange(-9, 9) << 59,
        )
        for row_id in range(120)
    ]
    input_df = table(
        sliced, "row long, doc_tokens long, queue long, lot long", documents
    )
    segments = assign_windows(input_df, weights, window, per_task).collect()
    assert sorted(map(tuple, segments)) == sorted(
        reference_round_robin(documents, weights, window)
    )


def test_splits_each_window_evenly_across_equal_sized_sources(spark, vocabulary):
    docs_df = table(
        spark, SCHEMA, [(doc_id, " a" * 199, f"site {doc_id}") for doc_id in range(300)]
    )
    by_window = group_by_key(
        records(pack(docs_df, vocabulary, tokens_per_task=9999)), "sequence_id"
    )
    for sequence_id in range(300 * 200 // 2048):
        assert len({segment["source"] for segment in by_window[sequence_id]}) == 300
        assert {segment["length"] for segment in by_window[sequence_id]} == {6, 7}


def test_handles_duplicate_rows_null_ids_and_many_sources(spark, vocabulary):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c", None)]
    rows += [(doc_id, None, f"site {doc_id}") for doc_id in range(2, 3000)]
    docs_df = with_conflicting_columns(
        table(spark, SCHEMA, rows), "ids", "row", "queue", "lot"
    )
    token_counts = Counter()
    for segment in collect_dicts(pack(docs_df, vocabulary)):
        token_counts[segment["doc_id"]] += segment["length"]
    assert token_counts == {1: 6, None: 2} | dict.fromkeys(range(2, 3000), 1)


def test_tokenizes_invalid_utf8_as_replacement_characters(spark, vocabulary, tokenizer):
    # The text deliberately contains invalid UTF-8.
    invalid_text = lit(b"a\xff b\xc3").cast("string")
    docs_df = table(spark, SCHEMA, [(1, None, "s")]).withColumn("text", invalid_text)
    expected = tokenizer.encode("a\ufffd b\ufffd", add_special_tokens=False).ids
    assert unpack_token_ids(collect_dicts(pack(docs_df, vocabulary))) == [
        *expected,
        END_ID,
    ]


def test_handles_empty_input(spark, vocabulary):
    assert pack(table(spark, SCHEMA, []), vocabulary).count() == 0
