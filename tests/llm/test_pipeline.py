"""Stage-level and end-to-end tests for the corpus pipeline. All documents are synthetic."""

from pathlib import Path
from random import Random

import corpus_pipeline
from meterflow.llm.frames import materialize
from meterflow.sources.scratch import get_checkpoint_dir
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    generate_paragraph,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import unpack_token_ids
from tests.llm.test_pii import plain_spans
from tests.support import group_by_key, records


def test_each_stage_handles_bad_documents_and_preserves_clean_ones(spark, tokenizer):
    rng = Random(16)
    clean_texts = {
        doc_id: generate_paragraph(rng, 12, ("aa", "bb")[doc_id % 2])
        for doc_id in range(20)
    }
    body, pii_body, null_id_text = (generate_paragraph(rng, 12) for _ in range(3))
    clean_texts |= {20: generate_paragraph(rng, 3000), None: null_id_text}
    texts = clean_texts | {
        30: None,
        32: "",
        34: "12 34 " * 50,
        40: "Kalo mi.",
        42: " ".join(f"{word}###" for word in generate_paragraph(rng, 9).split()),
        44: f"Home | News | Sport\n{body}",
        50: clean_texts[0],
        52: f"{clean_texts[2]} Kalo mi.",
        60: f"{pii_body} Write to kalo@example.org today.",
    }
    rows = [
        (doc_id, text, ("aa", "bb")[doc_id % 2], "web", 0)
        for doc_id, text in texts.items()
        if doc_id is not None
    ]
    rows += [rows[4], (None, null_id_text, None, None, None)]
    input_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "kept", "score", "spans", "row", "new_text"
    )

    docs_df, dropped_ids_by_stage = input_df, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        ids_before = {row.doc_id for row in docs_df.collect()}
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids_by_stage.append(
            ids_before - {row.doc_id for row in docs_df.collect()}
        )
    assert dropped_ids_by_stage == [{30, 32, 34}, {40, 42}, {50, 52}, set()]

    rows_by_id = collect_by_id(docs_df)
    expected = clean_texts | {44: body, 60: f"{pii_body} Write to [EMAIL] today."}
    assert {doc_id: row["text"] for doc_id, row in rows_by_id.items()} == expected
    assert [rows_by_id[doc_id]["n_chars"] for doc_id in (44, 60)] == [
        len(expected[doc_id]) for doc_id in (44, 60)
    ]
    assert {
        row[name] for row in rows_by_id.values() for name in ("kept", "spans", "row")
    } == {"mine"}

    segments = records(corpus_pipeline.STAGES[-1][1](spark, docs_df, ""), "start")
    for doc_id, doc_segments in group_by_key(segments, "doc_id").items():
        assert tokenizer.decode(unpack_token_ids(doc_segments)[:-1]) == expected.pop(
            doc_id
        )
    assert not expected


def test_cleans_sample_corpus_and_removes_intermediate_checkpoints(
    spark, sample_dir, tokenizer
):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    packed_df = corpus_pipeline.run(spark, sample_dir)
    new_files = {
        path.as_uri() for path in set(checkpoint_dir.rglob("*.parquet")) - files_before
    }
    assert new_files == set(packed_df.inputFiles())

    output_texts = {
        doc_id: tokenizer.decode(unpack_token_ids(segments)[:-1])
        for doc_id, segments in group_by_key(
            records(packed_df, "start"), "doc_id"
        ).items()
    }
    input_texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    assert sum(
        text == input_texts[doc_id] for doc_id, text in output_texts.items()
    ) > 0.6 * len(input_texts)
    assert min(len(input_texts[doc_id].split()) for doc_id in output_texts) >= 50
    assert len(set(output_texts.values())) == len(output_texts)
    assert any(map(plain_spans, input_texts.values()))
    assert not any(map(plain_spans, output_texts.values()))


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
