"""Rule-based URL filtering with a character language model fallback for unmatched URLs.

One variable-order Markov model is trained on the URLs the rules allow, and one on those they block.
A URL's per-character log-likelihood ratio is calibrated on held-out URLs (Platt, 1999) to give a
block probability. The models are stored as a Spark table of n-gram counts from rule-labelled URLs.
Frequent entries are broadcast, and the rest are joined to the URLs that need them.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    isnotnull,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    right,
    translate,
    when,
    xxhash64,
)

from meterflow.llm.arrays import (
    character_ngrams,
    list_lengths,
    list_parent_indices,
    concat_lists,
)
from meterflow.llm.frames import materialize, text_or_empty, valid_text, workspace
from meterflow.llm.lookups import Lookup

ALLOW, BLOCK = "allow", "block"
MAX_CONTEXT = 4
BROADCAST_GRAMS = 300_000

_VERDICTS = (ALLOW, BLOCK)
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_MIN_CONTEXT_USES = 3
_CALIBRATION_FOLDS = 5
_URL_MEGABYTES = 0.5


class UrlRule(NamedTuple):
    """A verdict for a lower-case host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The allow and block Markov models (Witten-Bell smoothed) and their calibration parameters.

    Attributes:
        counts: Per-verdict statistics for each string ``key``: its n-gram count (``uses``), and the
            total (``total``) and distinct (``variety``) counts of the characters that follow it.
            Infrequent contexts are pruned, so the model order varies.
        max_context: The maximum context length in characters.
        slope: The log odds of blocking per unit of the log ratio.
        intercept: The log odds of blocking at a log ratio of zero.
    """

    counts: DataFrame
    max_context: int
    slope: float = 1.0
    intercept: float = 0.0


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, and matching ``rule`` and ``verdict`` (null if none).

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A to Z lower-cased; the
    path runs from there to a ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    The longest matching rule takes precedence, with ties broken by rule order.
    """
    if any(rule.verdict not in _VERDICTS for rule in rules):
        raise ValueError(f"a rule's verdict must be one of {_VERDICTS}")
    url, pattern = text_or_empty("url"), "://([^/?#]*)([^?#]*)"
    lower_host = translate(
        regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.withColumns(
        {"host": lower_host, "path": regexp_extract(url, pattern, 2)}
    )

    dotted_host = concat(lit("."), "host")
    name = verdict = when(lit(False), "")
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        matches = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        name = name.when(matches, rule.host + rule.path)
        verdict = verdict.when(matches, rule.verdict)
    return parsed.withColumns({"rule": name, "verdict": verdict})


def train(examples: DataFrame, max_context: int = MAX_CONTEXT) -> UrlModel | None:
    """Train on distinct ``url`` and ``verdict`` pairs. Return None unless both verdicts occur.

    URLs are split by hash: about 80%, including at least one per verdict, are used for training
    and the rest for calibration. Calibration is skipped if the held-out set lacks either verdict.

    Args:
        examples: Labelled URLs. Rows with a null URL or an unrecognized verdict are ignored.
        max_context: The maximum context length in characters.
    """
    verdict = col("verdict")
    url_hash = xxhash64("url")
    valid_examples = examples.where(isnotnull("url") & verdict.isin(*_VERDICTS))
    with workspace(examples.sparkSession) as persist:
        labelled = materialize(valid_examples.select("url", "verdict").distinct())
        min_hashes = dict(labelled.groupBy(verdict).agg(F.min(url_hash)).collect())
        if len(min_hashes) < len(_VERDICTS):
            return None
        is_held_out = (url_hash % _CALIBRATION_FOLDS == 0) & ~url_hash.isin(
            *min_hashes.values()
        )
        model = UrlModel(
            persist(_count_ngrams(labelled.where(~is_held_out), max_context)),
            max_context,
        )

        # The log ratio is a mean of bounded terms, so the number of bins collected is bounded.
        scored = score(labelled.where(is_held_out), model)
        bins = scored.groupBy(F.round("log_ratio", 3).alias("ratio")).agg(
            *_count_by_verdict()
        )
        columns = bins.toArrow().sort_by("ratio").columns
    slope, intercept = _fit_sigmoid(*(column.to_numpy() for column in columns))
    return replace(model, slope=slope, intercept=intercept)


def score(
    pages: DataFrame, model: UrlModel, broadcast_grams: int = BROADCAST_GRAMS
) -> DataFrame:
    """Add each ``url``'s ``log_ratio`` and the calibrated ``block_probability``.

    ``log_ratio`` is the log-likelihood ratio of the block model to the allow model, in nats per
    character. ``broadcast_grams`` does not affect the results.
    """
    width = model.max_context + 1

    def extract_ngrams(urls: pa.Array) -> pa.ListArray:
        empty_context = pa.array([[""]] * len(urls), pa.list_(pa.string()))
        return concat_lists(
            [empty_context, *(character_ngrams(urls, n + 1) for n in range(width))]
        )

    lookup = Lookup(model.counts, broadcast_grams, megabytes=_URL_MEGABYTES)
    padded = _padded_url(model.max_context)
    ratio_fn = partial(_compute_log_ratios, width)
    scored = lookup.with_result(
        pages, "log_ratio", padded, extract_ngrams, ratio_fn, "double"
    )
    log_odds = model.slope * col("log_ratio") + model.intercept
    return scored.withColumn("block_probability", 1 / (1 + exp(-log_odds)))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.5
) -> DataFrame:
    """Assign each ``url`` a verdict by rule, falling back to a model trained on the matched URLs.

    Adds the columns of :func:`apply_rules` and :func:`score`, overwriting any with the same names.
    An unmatched URL is blocked only if its probability is strictly greater than ``threshold``.
    If the rules do not yield examples of both verdicts, the scores are null and unmatched URLs are
    allowed. A null URL is scored as an empty string, and URLs are never truncated. Duplicate URLs
    count once in training and get identical results. Empty input returns no rows.
    """
    labelled = apply_rules(pages, rules)
    null_scores = dict.fromkeys(
        ["log_ratio", "block_probability"], lit(None).cast("double")
    )
    scored = (
        score(labelled, model)
        if (model := train(labelled))
        else labelled.withColumns(null_scores)
    )
    predicted_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def _compute_log_ratios(width: int, urls: pa.Array, entries: pa.Table) -> pa.Array:
    """Compute each URL's mean log ratio, smoothing from the empty to the longest known context."""
    url_ngrams = character_ngrams(urls, width)
    ngrams = url_ngrams.flatten().dictionary_encode()

    def get_counts(start: int, end: int) -> dict[str, np.ndarray]:
        keys = pc.utf8_slice_codeunits(ngrams.dictionary, start, end)
        matched = entries.drop_columns("key").take(pc.index_in(keys, entries["key"]))
        return {
            name: matched[name].fill_null(0).to_numpy() for name in matched.column_names
        }

    probs = {
        label: np.full(len(ngrams.dictionary), _UNSEEN_PROBABILITY)
        for label in _VERDICTS
    }
    for start in reversed(range(width)):
        context = get_counts(start, width - 1)
        ngram = get_counts(start, width)
        for verdict, prob in probs.items():
            total = context[f"{verdict}_total"]
            n_distinct = context[f"{verdict}_variety"]
            smoothed_count = ngram[f"{verdict}_uses"] + n_distinct * prob
            np.divide(smoothed_count, total + n_distinct, out=prob, where=total > 0)
    log_ratios = np.log(probs[BLOCK] / probs[ALLOW])[ngrams.indices.to_numpy()]
    return pa.array(
        np.bincount(list_parent_indices(url_ngrams), log_ratios)
        / list_lengths(url_ngrams)
    )


def _padded_url(max_context: int) -> Column:
    return concat(lit(_START * max_context), lower(valid_text("url")), lit(_END))


def _count_by_verdict() -> list[Column]:
    return [count_if(col("verdict") == verdict).alias(verdict) for verdict in _VERDICTS]


def _count_ngrams(labelled: DataFrame, max_context: int) -> DataFrame:
    """Build the count table for both models, rolling up shorter n-grams from the longest ones."""
    width = max_context + 1
    ngrams = regexp_extract_all(
        _padded_url(max_context), lit(f"(?s)(?=(.{{{width}}}))."), 1
    )
    suffixes = array(*(right("gram", lit(length + 1)) for length in range(width)))
    context = left("gram", F.length("gram") - 1)
    ngram_count = col(ALLOW) + col(BLOCK)
    is_context = col("key") != col("gram")
    aggregations = (
        F.sum(when(condition, value).otherwise(0)).alias(f"{verdict}_{name}")
        for verdict in _VERDICTS
        for name, condition, value in (
            ("uses", ~is_context, col(verdict)),
            ("total", is_context, col(verdict)),
            ("variety", is_context & (col(verdict) > 0), 1),
        )
    )
    return (
        labelled.select("verdict", explode(ngrams).alias("gram"))
        .groupBy("gram")
        .agg(*_count_by_verdict())
        .withColumn("gram", explode(suffixes))
        .groupBy("gram")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in _VERDICTS))
        .withColumn(
            "context_uses", F.sum(ngram_count).over(Window.partitionBy(context))
        )
        .where(col("context_uses") >= _MIN_CONTEXT_USES)
        .withColumn("key", explode(array("gram", context)))
        .groupBy("key")
        .agg(F.sum(ngram_count).alias("count"), *aggregations)
    )


def _fit_sigmoid(
    ratios: np.ndarray, allowed: np.ndarray, blocked: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method and return its slope and intercept.

    Label smoothing keeps the weights finite when the classes are perfectly separable.
    """
    if not allowed.any() or not blocked.any():
        return 1.0, 0.0
    targets = blocked * (blocked.sum() + 1) / (blocked.sum() + 2) + allowed / (
        allowed.sum() + 2
    )
    features = np.column_stack([ratios, np.ones_like(ratios)])
    totals = allowed + blocked
    weights = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            totals * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, features.T @ (targets - totals * probs))
    return float(weights[0]), float(weights[1])
