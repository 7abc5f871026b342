"""Tests for language identification: reference scorer parity, held-out accuracy and edge cases."""

import math
import re
from collections import Counter
from itertools import product
from random import Random

import pytest

from meterflow.llm.language import identify_language, filter_by_language, train
from meterflow.llm.queries import document_languages
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    make_documents,
    generate_paragraph,
    collect_dicts,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


def labelled_rows():
    rng = Random(9)
    rows = [
        (generate_paragraph(rng, 5, lang), lang)
        for lang in [*SYLLABLES, "aa"]
        for _ in range(20)
    ]
    return [*rows, ("kalomi " * 99, "cc"), (None, "dd"), ("ignored", None)]


@pytest.fixture(scope="module")
def model(spark):
    return train(table(spark, LABELLED_SCHEMA, labelled_rows()))


def reference_words(text):
    return re.findall(r"[^\W\d_]{1,32}", (text or "").lower())


def reference_ngrams(word, length):
    ngrams = (f" {word} "[i : i + length] for i in range(len(word) + 3 - length))
    return [ngram for ngram in ngrams if ngram != " "]


def reference_gains(counts, group_key):
    totals, gains = Counter(), {}
    for (feature, lang), count in counts.items():
        totals[group_key(feature), lang] += count
    frequencies = {
        key: count / totals[group_key(key[0]), key[1]] for key, count in counts.items()
    }
    min_frequency = min(frequencies.values())
    for (feature, lang), frequency in frequencies.items():
        gains.setdefault(feature, Counter())[lang] = (
            math.log(frequency / min_frequency) + 2
        )
    return gains


def reference_predictions(training_rows, texts):
    counts = Counter(
        (word, lang)
        for text, lang in training_rows
        if lang
        for word in reference_words(text)
    )
    lang_totals = Counter(lang for _, lang in counts.elements())
    languages = sorted(lang_totals, key=lambda lang: (-lang_totals[lang], lang))
    lengths = 4, 3, 2, 1
    training_ngrams = (
        (ngram, lang)
        for word, lang in counts
        for n in lengths
        for ngram in reference_ngrams(word, n)
    )
    word_gains = reference_gains(counts, lambda _: 0)
    ngram_gains = reference_gains(Counter(training_ngrams), len)

    def score_word(word):
        backoffs = (
            [
                ngram_gains[ngram]
                for ngram in reference_ngrams(word, n)
                if ngram in ngram_gains
            ]
            for n in lengths
        )
        matched_gains = (
            [word_gains[word]]
            if word in word_gains
            else next(filter(None, backoffs), [Counter()])
        )
        return [
            sum(gains[lang] for gains in matched_gains) / len(matched_gains)
            for lang in languages
        ]

    for text in texts:
        word_scores = [score_word(word) for word in reference_words(text)]
        totals = [sum(column) for column in zip(*word_scores)]
        best_index = totals.index(max(totals))
        probabilities = (
            math.exp(scores[best_index]) / sum(map(math.exp, scores))
            for scores in word_scores
            if any(scores)
        )
        yield languages[best_index], pytest.approx(
            sum(probabilities) / len(word_scores), abs=1e-5
        )


def collect_predictions(spark, model, texts, **options):
    rows_by_id = collect_by_id(
        identify_language(make_documents(spark, texts), model, **options)
    )
    return [
        (rows_by_id[doc_id]["lang_pred"], rows_by_id[doc_id]["score"])
        for doc_id in range(len(texts))
    ]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    rows_by_id = collect_by_id(document_languages(spark, sample_dir))
    held_out = [
        row
        for row in read_sample_rows(sample_dir, "documents")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    assert len(held_out) > 100
    n_correct = sum(
        rows_by_id[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    )
    assert n_correct >= 0.98 * len(held_out)


def test_prefers_known_words_and_backs_off_to_ngrams(spark, model):
    texts = ["Kalomi", "kalomikalomikalomi", "schungachpfenerung", "xçx"]
    assert [lang for lang, _ in collect_predictions(spark, model, texts)] == [
        "cc",
        "aa",
        "bb",
        "cc",
    ]


def test_predictions_match_reference_regardless_of_broadcast_limit(spark, model):
    rng = Random(10)
    mixtures = (rng.choices([*SYLLABLES], k=3) for _ in range(40))
    texts = [
        " ".join(generate_paragraph(rng, 1, lang) for lang in mixture)
        for mixture in mixtures
    ]
    texts += [
        "xçx qqq",
        "Kalomi",
        "zaz",
        *texts[:2],
        *(text for text, _ in labelled_rows()[:50:9]),
    ]
    baseline = collect_predictions(spark, model, texts)
    assert baseline == list(reference_predictions(labelled_rows(), texts))
    for limit in (0, 200):
        assert (
            collect_predictions(spark, model, texts, broadcast_uses=limit) == baseline
        )


def test_recognizes_all_words_with_tied_frequencies(spark):
    words = ["".join(letters) for letters in product("abcdefgh", repeat=4)]
    Random(3).shuffle(words)
    rows = [(" ".join(words[i::200]), ("aa", "bb")[i % 2]) for i in range(200)]
    model = train(table(spark, LABELLED_SCHEMA, rows))
    predictions = collect_predictions(
        spark, model, [text[:14] for text, _ in rows], broadcast_uses=4000
    )
    assert [lang for lang, _ in predictions] == [lang for _, lang in rows]


def test_handles_edge_case_texts(spark, model):
    rng = Random(11)
    long_mixed_text = (
        f"{generate_paragraph(rng, 3000, 'aa')} {generate_paragraph(rng, 6000, 'bb')}"
    )
    predictions = collect_predictions(
        spark, model, [None, "", "12 + 3 😀", "日本語" * 50, long_mixed_text]
    )
    assert predictions[:4] == [("und", 0), ("und", 0), ("und", 0), ("aa", 0)]
    assert predictions[4] == ("bb", pytest.approx(0.6, abs=0.1))


def test_filter_keeps_only_rows_with_identified_language(spark, model):
    texts = [
        generate_paragraph(Random(12), 2, "aa"),
        generate_paragraph(Random(12), 2, "bb"),
        "日本語",
        "123",
        None,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "score", "lang_pred"
    )
    filtered_rows = collect_dicts(filter_by_language(docs_df.union(docs_df), model))
    assert sorted((row["doc_id"], row["score"]) for row in filtered_rows) == [
        (doc_id, "mine") for doc_id in (0, 0, 1, 1)
    ]
    assert list(
        collect_by_id(filter_by_language(docs_df, model, languages=["bb"]))
    ) == [1]
    assert collect_by_id(identify_language(docs_df, model))[0]["lang_pred"] == "aa"


def test_handles_empty_training_data_and_empty_input(spark, model):
    untrained_model = train(table(spark, LABELLED_SCHEMA, []))
    assert collect_predictions(spark, untrained_model, ["kalomi"]) == [("und", 0)]
    assert list(
        collect_by_id(
            filter_by_language(make_documents(spark, ["kalomi", "1"]), untrained_model)
        )
    ) == [0]
    assert identify_language(make_documents(spark, []), model).count() == 0
