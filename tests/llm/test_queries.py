"""Check named corpus queries against SQL or Python references, and native operators' query plans."""

import html
import math
import re
import zlib
from hashlib import sha256
from itertools import cycle
from urllib.parse import urlsplit

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterflow.llm import queries, queries_sql
from meterflow.llm.quality import COUNT_COLUMNS
from tests.llm.support import collect_by_id, read_sample_rows
from tests.llm.test_language import reference_predictions
from tests.llm.test_packing import assert_contiguous
from tests.llm.test_pii import REFERENCE_RULES, plain_spans
from tests.llm.test_quality import reference_counts, reference_rejection_reason
from tests.support import assert_same_table, group_by_key, records

TABLES = "documents", "embeddings", "pages"


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture
def paired(spark, sample_dir):
    """Return a function that runs a one-to-one query and pairs each input row with its result."""

    def run(query, table="documents", key="doc_id"):
        results = collect_by_id(query(spark, sample_dir), key)
        rows = read_sample_rows(sample_dir, table)
        assert len(results) == len(rows)
        return [(row, results[row[key]]) for row in rows]

    return run


@pytest.mark.parametrize(
    "name",
    [
        "near_copy_components",
        "nearest_vectors",
        "top_collocations",
        "compressed_vectors",
        "archived_pages",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_agrees_with_sql(spark, sample_dir, name)


@pytest.mark.parametrize("name", ["compressed_vectors", "archived_pages"])
@pytest.mark.parametrize("n_rows", [0, 60])
def test_query_matches_reference_sql_on_edge_cases(
    spark, sample_dir, tmp_path, name, n_rows
):
    edge_cases = [
        {},
        {"label": None, "url": None},
        {"embedding": None, "html": None},
        {"embedding": [0.25] * 64, "html": "<p>é</p>"},
        {"embedding": [math.nan] * 64, "html": ""},
        {"embedding": [None] + [0.0] * 63},
    ]
    for table in TABLES:
        source = pq.read_table(f"{sample_dir}/{table}.parquet")[:n_rows]
        rows = [
            row | overrides
            for row, overrides in zip(source.to_pylist(), cycle(edge_cases))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema), tmp_path / f"{table}.parquet"
        )
    assert_agrees_with_sql(spark, str(tmp_path), name)


def assert_agrees_with_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_token_digests(paired, tokenizer):
    for document, result in paired(queries.token_digests):
        ids = tokenizer.encode(document["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert list(result.values())[1:] == [len(ids), *map(digest, texts)]


def test_url_verdicts(paired):
    for page, result in paired(queries.url_verdicts, "pages", "page_id"):
        host, path = urlsplit(page["url"]).netloc.lower(), urlsplit(page["url"]).path
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        model_fallback = None, "block" if result["block_probability"] > 0.5 else "allow"
        expected = max(
            matching_rules, key=lambda match: len(match[0]), default=model_fallback
        )
        assert list(result.values())[1:5] == [host, path, *expected]


def test_chat_digests(spark, sample_dir):
    result_df = queries.chat_digests(
        queries.read_table(spark, sample_dir, "conversations")
    )
    rows = sorted(
        read_sample_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    )
    chats = group_by_key(rows, "conv_id")
    for row in records(result_df):
        turns = chats.pop(row["conv_id"])
        transcript = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
        assistant_text = "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        assert [*row.values()][1:5] == [
            len(turns),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
        ]
        assert row["formatted_chars"] > sum(len(turn["text"]) for turn in turns)
    assert not chats


def test_page_texts(paired):
    for page, result in paired(queries.page_texts, "pages", "page_id"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert list(result.values())[1:] == [page["url"], text, len(text)]


def test_packed_pieces(spark, sample_dir, tokenizer):
    segments = records(
        queries.packed_pieces(spark, sample_dir), "sequence_id", "offset"
    )
    for sequence in group_by_key(segments, "sequence_id").values():
        assert_contiguous(sequence, "offset")
        assert (
            sum(segment["length"] for segment in sequence) == 2048
            or sequence[-1] is segments[-1]
        )
    segments_by_doc = group_by_key(segments, "doc_id")
    for document in read_sample_rows(sample_dir, "documents"):
        ids = [*tokenizer.encode(document["text"], add_special_tokens=False).ids, 1]
        doc_segments = segments_by_doc[document["doc_id"]]
        assert_contiguous(doc_segments, "start")
        assert {segment["doc_tokens"] for segment in doc_segments} == {len(ids)}
        id_chunks = np.split(
            np.array(ids, "<u4"), [segment["start"] for segment in doc_segments[1:]]
        )
        assert [segment["ids_crc32"] for segment in doc_segments] == [
            zlib.crc32(chunk) for chunk in id_chunks
        ]


def test_personal_data_spans(paired):
    for document, result in paired(queries.personal_data_spans):
        spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in plain_spans(document["text"])
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        assert list(result.values())[1:6] == [*counts, digest(",".join(spans))]
        assert result["spans"].startswith(",".join(spans))


def test_document_languages(paired):
    pairs = paired(queries.document_languages)
    for document, result in pairs:
        assert result["held_out"] == (
            zlib.crc32(str(document["doc_id"]).encode()) % 5 == 0
        )
    training_data = [
        (doc["text"], doc["lang"]) for doc, result in pairs if not result["held_out"]
    ]
    expected = reference_predictions(
        training_data, [document["text"] for document, _ in pairs]
    )
    assert [(result["lang_pred"], result["score"]) for _, result in pairs] == list(
        expected
    )


def test_document_quality(paired):
    for document, result in paired(queries.document_quality):
        counts, lines = reference_counts(document["text"]), document["text"].split("\n")
        base_failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        dropped_chars = sum(
            len(line)
            for line in lines
            if line.strip() and reference_rejection_reason(line)
        )
        is_kept = not base_failed and 100 * dropped_chars <= 30 * sum(map(len, lines))
        assert [result[name] for name in COUNT_COLUMNS] == counts
        assert (result["base_failed"], result["kept"]) == (base_failed, is_kept)


def test_quality_and_chat_plans_have_no_python_udfs_or_extra_shuffles(
    spark, sample_dir, capsys
):
    queries.document_quality(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    queries.chat_digests(
        queries.read_table(spark, sample_dir, "conversations")
    ).explain()
    plan = capsys.readouterr().out
    assert re.findall("Python|Arrow|Exchange|FileScan", plan) == [
        "Exchange",
        "FileScan",
    ]
