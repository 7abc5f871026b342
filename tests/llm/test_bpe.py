"""Tests of BPE encoding and decoding against the ``tokenizers`` library run on whole texts."""

import os
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from meterflow.llm.bpe import decode, encode, build_word_table
from meterflow.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, Vocabulary
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_paragraph,
    collect_dicts,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 \u3000\ufeff\0",
    *(
        "  ",
        "'s",
        "'ll",
        "'S",
        "''",
        "it",
        "Word",
        "naïve",
        "é",
        "日本語",
        "😀",
        "42",
        "½",
        "٣",
    ),
    *("!?", "<|endoftext|>", "<|", "|>", "-", "\U0001e4d0", "\U00011f50"),
]


def make_edge_case_texts():
    rng = Random(3)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(600)
    ]
    return [
        *random_texts,
        None,
        "",
        "a" * 50_000,
        " " * 30_000,
        "!" * 30_000,
        generate_paragraph(rng, 25_000),
    ]


@pytest.mark.parametrize("frequent_words", [0, 40, 10**6])
def test_token_ids_match_reference_and_round_trip(
    spark, vocabulary, tokenizer, frequent_words
):
    texts = make_edge_case_texts()
    encoded_df = encode(make_documents(spark, texts), vocabulary, frequent_words)
    actual = collect_by_id(decode(encoded_df.drop("text"), vocabulary))
    for doc_id, text in enumerate(texts):
        assert (
            actual[doc_id]["ids"]
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert actual[doc_id]["text"] == (text or "")


def test_pre_tokenization_matches_reference_for_all_characters(
    spark, vocabulary, tokenizer
):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    words = (
        make_documents(spark, [characters])
        .select(vocabulary.words(col("text")))
        .first()[0]
    )
    spans = [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(characters)]
    assert [len(word) for word in words] == [end - start for start, end in spans]


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    word_counts = build_word_table(
        make_documents(spark, ["to be or", "to be"]), vocabulary
    ).select("word", "count")
    assert sorted(map(tuple, word_counts.collect())) == [
        (" be", 2),
        (" or", 1),
        ("to", 2),
    ]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark, vocabulary):
    rows = [
        (1, "rare words"),
        (1, "rare words"),
        (1, "others"),
        (None, "no id"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "word", "position", "ids"
    )
    actual = collect_dicts(
        decode(encode(docs, vocabulary, frequent_words=0).drop("text"), vocabulary)
    )
    assert Counter((row["doc_id"], row["text"] or None) for row in actual) == Counter(
        rows
    )
    assert {(row["word"], row["position"], row["odd.name"]) for row in actual} == {
        ("mine",) * 3
    }


def test_decode_matches_reference_for_edge_case_ids(spark, vocabulary, tokenizer):
    rng = Random(4)
    id_lists = [[rng.randrange(300) for _ in range(20)] for _ in range(50)] + [
        [999_999, 50256],
        [],
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, 64])]
    actual = collect_by_id(
        decode(table(spark, "doc_id long, ids array<int>", rows), vocabulary)
    )
    for doc_id, ids in enumerate(id_lists):
        assert actual[doc_id]["text"] == tokenizer.decode(
            ids, skip_special_tokens=False
        )
    assert (actual[-1]["text"], actual[-2]["text"]) == ("", "a")


def test_empty_table(spark, vocabulary):
    assert (
        decode(encode(make_documents(spark, []), vocabulary), vocabulary).count() == 0
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(
            os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
        )
