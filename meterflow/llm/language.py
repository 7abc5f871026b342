"""Word-based language identification with backoff to character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its longest known character n-grams (Jauhiainen et al., 2016).

The model consists of two DataFrames holding every word and n-gram in the labelled documents.
Frequent words are scored with a broadcast lookup; only rare words need a shuffle join. Scores are
fixed-point integers, so their sums do not depend on which lookup path is used.
"""

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    when,
    zip_with,
)

from meterflow.llm.arrays import (
    character_ngrams,
    list_lengths,
    list_parent_indices,
    to_list_array,
    concat_lists,
    run_sums,
)
from meterflow.llm.frames import (
    broadcast_if_small,
    document_key,
    temp_column_name,
    materialize,
    text_or_empty,
    workspace,
)
from meterflow.llm.lookups import Lookup

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MIN_SCORE = 0.35
BROADCAST_USES = 400_000

_NGRAM_LENGTHS = (4, 3, 2, 1)
# Longer runs of letters, as in scripts without spaces, are split into multiple words.
_WORD = r"\p{L}[\p{L}\p{M}]{0,31}"
# A feature missing from a language gets a log frequency this many nats below the rarest feature.
_ABSENCE_PENALTY = 2.0
_FIXED_POINT_SCALE = 1 << 20
# `gains` and `votes` are per-language sums over a text's scored words; `rest` holds the unscored words.
_SCORE_SCHEMA = "n_words int, gains array<long>, votes array<long>, rest array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram frequencies.

    Attributes:
        languages: Language labels, in descending order of training word count.
        words: One row per word (``key``) with its ``count`` and ``uses``, an array of ``language``
            index and ``gain`` for each language it occurs in. The gain is the log frequency
            relative to that of a missing feature.
        grams: Character n-grams of the words, with the same schema.
    """

    languages: list[str]
    words: DataFrame
    grams: DataFrame


def train(docs: DataFrame) -> LanguageModel:
    """Train a model by counting the words and n-grams in ``text`` per ``lang``, without pruning.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time. If
    there are no usable rows, the model has no languages. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    labelled_words = docs.where(isnotnull("lang")).select(
        col("lang").cast("string"), explode(_words(text_or_empty())).alias("key")
    )
    with workspace(docs.sparkSession) as persist_result:
        word_counts = materialize(labelled_words.groupBy("lang", "key").count())
        language_sizes = word_counts.groupBy("lang").agg(F.sum("count").alias("size"))
        top_languages = language_sizes.orderBy(desc("size"), "lang").take(
            MAX_LANGUAGES + 1
        )
        languages = [row.lang for row in top_languages]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

        # Count each distinct word once, because out-of-vocabulary words resemble rare words.
        padded = concat(lit(" "), "key", lit(" ")).alias("word")
        length = col("kind")
        ngram_counts = materialize(
            word_counts.select(
                "lang", padded, explode(lit([*_NGRAM_LENGTHS])).alias("kind")
            )
            .where(F.length("word") >= length)
            .withColumn(
                "start", explode(sequence(lit(1), F.length("word") - length + 1))
            )
            .select(
                "lang", "kind", substring("word", col("start"), length).alias("key")
            )
            .where(col("key") != " ")
            .groupBy("lang", "kind", "key")
            .count()
        )
        tables = (
            _compute_feature_gains(df, languages)
            for df in (word_counts.withColumn("kind", lit(0)), ngram_counts)
        )
        return LanguageModel(languages, *map(persist_result, tables))


def identify_language(
    docs: DataFrame, model: LanguageModel, broadcast_uses: int = BROADCAST_USES
) -> DataFrame:
    """Predict the language from ``text`` alone, adding or replacing ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the predicted language's share of the word votes, so it is low for
    mixed-language or unfamiliar text. Ties go to the language with more training words. Text made
    of unknown characters gets the language with the most training words and score 0. The result is
    ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
    Texts are not truncated. Duplicate rows get identical results, and empty input returns no rows.

    Args:
        docs: DataFrame with ``doc_id`` (may be null or duplicated) and ``text`` columns.
        model: A model returned by :func:`train`.
        broadcast_uses: Maximum number of (word, language) pairs to broadcast. Does not affect the
            result.
    """
    key_col = temp_column_name()
    prediction_col = temp_column_name()
    with workspace(docs.sparkSession) as persist_result:
        predictions = persist_result(
            _predict_languages(docs, model, broadcast_uses)
            .distinct()
            .toDF(key_col, prediction_col)
        )
    return (
        docs.withColumn(key_col, document_key(text_or_empty()))
        .join(broadcast_if_small(predictions), key_col)
        .withColumns(
            {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
        )
        .drop(key_col, prediction_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. Texts without letters are always dropped. If the model has no
    languages, all other rows are kept.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(_WORD))
    key_col = temp_column_name()
    prediction = col("verdict")
    is_allowed = prediction.lang_pred.isin(
        *(model.languages if languages is None else languages)
    )
    with workspace(docs.sparkSession) as persist_result:
        predictions = _predict_languages(docs, model, BROADCAST_USES)
        rejected = predictions.where(~is_allowed | (prediction.score < min_score))
        rejected_keys = persist_result(
            rejected.select(col("key").alias(key_col)).distinct()
        )
    keyed_docs = docs.withColumn(key_col, document_key(text_or_empty()))
    return keyed_docs.join(broadcast_if_small(rejected_keys), key_col, "anti").drop(
        key_col
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _compute_feature_gains(counts: DataFrame, languages: list[str]) -> DataFrame:
    """Build a model table from feature counts, normalizing per language and feature kind."""
    count = col("count")
    totals = materialize(
        counts.groupBy("lang", "kind").agg(
            F.sum(count).alias("total"), F.min(count).alias("least")
        )
    )
    min_frequency = min((row.least / row.total for row in totals.collect()), default=1)
    gain = log(count / col("total")) - math.log(min_frequency) + _ABSENCE_PENALTY
    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    lang_gain = struct(
        lang_index.cast("int").alias("language"),
        (gain * _FIXED_POINT_SCALE).cast("int").alias("gain"),
    )
    return (
        counts.join(broadcast(totals), ["lang", "kind"])
        .select("key", count, lang_gain.alias("use"))
        .repartition("key")
        .groupBy("key")
        .agg(F.sum(count).alias("count"), collect_list("use").alias("uses"))
    )


def _predict_languages(
    docs: DataFrame, model: LanguageModel, broadcast_uses: int
) -> DataFrame:
    """Return each row's ``key`` and a ``verdict`` struct of ``lang_pred`` and ``score``."""
    key = document_key(text_or_empty()).alias("key")
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    n_languages = len(model.languages)
    if not n_languages:
        return docs.select(key, undetermined.alias("verdict"))

    # Scale the chunk size to bound memory: a task holds one value per language and distinct word.
    word_lookup, ngram_lookup = (
        Lookup(table, broadcast_uses, size("uses"), megabytes=min(4, 64 / n_languages))
        for table in (model.words, model.grams)
    )
    score_words, score_ngrams = (
        partial(_score_texts, gain_fn, n_languages)
        for gain_fn in (_known_word_gains, _backoff_gains)
    )
    score_cols = ["frequent"]
    frequent_scores = word_lookup.from_head(
        _words(text_or_empty()), score_words, _SCORE_SCHEMA
    )
    df = docs.select(key, frequent_scores.alias("frequent"))
    if not word_lookup.is_all_head:
        score_cols.append("rare")
        unscored = col("frequent.rest")
        df = word_lookup.with_result(
            materialize(df),
            "rare",
            unscored,
            lambda lists: lists,
            score_words,
            _SCORE_SCHEMA,
        )
    unscored = col(score_cols[-1]).rest
    df = ngram_lookup.with_result(
        materialize(df),
        "unseen",
        unscored,
        _backoff_ngrams,
        score_ngrams,
        _SCORE_SCHEMA,
    )

    def sum_scores(field: str) -> Column:
        arrays = (col(name)[field] for name in (*score_cols, "unseen"))
        return reduce(
            lambda left, right: zip_with(left, right, lambda a, b: a + b), arrays
        )

    n_words = col("frequent.n_words")
    best_index = array_position("gains", array_max("gains")).cast("int") - 1
    score = sum_scores("votes")[best_index] / n_words / _FIXED_POINT_SCALE
    best_match = struct(
        lit(model.languages)[best_index].alias("lang_pred"), score.alias("score")
    )
    prediction = when(n_words > 0, best_match).otherwise(undetermined).alias("verdict")
    return df.withColumn("gains", sum_scores("gains")).select("key", prediction)


def _score_texts(
    gains_of: Callable[[pa.Array, pa.Table, int], np.ndarray],
    n_languages: int,
    word_lists: pa.Array,
    entries: pa.Table,
) -> pa.StructArray:
    """Score each text's words, splitting one vote per word across languages by a softmax of its gains."""
    words = word_lists.flatten()
    text_indices = list_parent_indices(word_lists)
    n_texts = len(word_lists)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    gains = gains_of(encoded.dictionary, entries, n_languages)
    odds = np.exp((gains - gains.max(axis=1, keepdims=True)) / _FIXED_POINT_SCALE)
    is_scored = gains.any(axis=1)
    votes = (
        np.rint(_FIXED_POINT_SCALE * odds / odds.sum(axis=1, keepdims=True))
        * is_scored[:, None]
    )

    def sum_by_text(values: np.ndarray) -> pa.ListArray:
        sums = np.column_stack(
            [np.bincount(text_indices, weights[codes], n_texts) for weights in values.T]
        )
        return to_list_array(
            sums.ravel().astype(np.int64), np.full(n_texts, n_languages)
        )

    is_unscored = ~is_scored[codes]
    unscored = to_list_array(
        words.filter(is_unscored),
        np.bincount(text_indices[is_unscored], minlength=n_texts),
    )
    columns = [
        word_lists.value_lengths(),
        sum_by_text(gains),
        sum_by_text(votes),
        unscored,
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "gains", "votes", "rest"])


def _known_word_gains(
    words: pa.Array, entries: pa.Table, n_languages: int
) -> np.ndarray:
    return _mean_gains(
        to_list_array(words, np.ones(len(words), int)), entries, n_languages
    )


def _backoff_gains(words: pa.Array, entries: pa.Table, n_languages: int) -> np.ndarray:
    gains = np.zeros((len(words), n_languages))
    for length in _NGRAM_LENGTHS:
        if len(unscored := np.flatnonzero(~gains.any(axis=1))):
            gains[unscored] = _mean_gains(
                _word_ngrams(words.take(unscored), length), entries, n_languages
            )
    return gains


def _mean_gains(
    features: pa.ListArray, entries: pa.Table, n_languages: int
) -> np.ndarray:
    """Return the mean gain per language of each list's known features, or zeros if none are known."""
    entry_indices = pc.index_in(features.flatten(), entries["key"])
    parent_indices = list_parent_indices(features)[
        entry_indices.is_valid().to_numpy(zero_copy_only=False)
    ]
    lang_gains = entries["uses"].take(entry_indices.drop_null()).combine_chunks()
    languages, gains = (column.to_numpy() for column in lang_gains.flatten().flatten())
    flat_indices = (
        np.repeat(parent_indices, list_lengths(lang_gains)) * n_languages + languages
    )
    sums = np.bincount(flat_indices, gains, len(features) * n_languages).reshape(
        -1, n_languages
    )
    return (
        sums
        // np.maximum(np.bincount(parent_indices, minlength=len(features)), 1)[:, None]
    )


def _word_ngrams(words: pa.Array, length: int) -> pa.ListArray:
    return character_ngrams(pc.binary_join_element_wise(" ", words, " ", ""), length)


def _backoff_ngrams(word_lists: pa.Array) -> pa.ListArray:
    """Return the character n-grams of each text's words for all backoff lengths."""
    ngrams = concat_lists(
        [_word_ngrams(word_lists.flatten(), length) for length in _NGRAM_LENGTHS]
    )
    return to_list_array(
        ngrams.flatten(), run_sums(list_lengths(ngrams), list_lengths(word_lists))
    )
