"""Test URL rules on handwritten cases and the models on held-out hosts. All URLs are synthetic."""

import math
from collections import Counter
from itertools import product
from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import avg, xxhash64

from meterflow.llm.queries import URL_RULES
from meterflow.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    score,
    train,
)
from tests.llm.support import (
    collect_by_id,
    collect_dicts,
    table,
    with_conflicting_columns,
    words,
)

RULES = [UrlRule(ALLOW, "test"), UrlRule(BLOCK, "invalid")]


def make_urls_df(spark, urls):
    return table(spark, "url string", [(url,) for url in urls])


def generate_urls(seed, count, language, tld):
    rng = Random(seed)
    url_parts = (words(rng, 4, language) for _ in range(count))
    return [f"https://{host}.{tld}/{'/'.join(path)}" for host, *path in url_parts]


def generate_rule_matching_urls():
    return generate_urls(1, 300, "aa", "test") + generate_urls(2, 300, "bb", "invalid")


def test_url_parsing_and_rule_matching(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x=/de/#y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?to=/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "x://net/": ("net", "/", "net/"),
        "http://planet/": ("planet", "/", None),
        "http://É.org/fr/a://b\n": ("É.org", "/fr/a://b\n", "org/fr/"),
        "example.com/de/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    results = collect_by_id(apply_rules(make_urls_df(spark, cases), URL_RULES), "url")
    assert {
        url: (row["host"], row["path"], row["rule"]) for url, row in results.items()
    } == cases
    verdicts = {None: None} | {
        rule.host + rule.path: rule.verdict for rule in URL_RULES
    }
    assert all(row["verdict"] == verdicts[row["rule"]] for row in results.values())


def test_unmatched_urls_are_classified_like_similar_labelled_urls(spark):
    expected = dict.fromkeys(generate_urls(3, 50, "aa", "example"), ALLOW)
    expected |= dict.fromkeys(generate_urls(4, 50, "bb", "example"), BLOCK)
    expected |= dict.fromkeys(generate_urls(5, 1, "bb", "test"), ALLOW)
    expected["https://kalo.example/" + "kalomi/" * 100 + "schungach/" * 20_000] = BLOCK
    results = collect_by_id(
        filter_urls(
            make_urls_df(spark, [*generate_rule_matching_urls(), *expected]), RULES
        ),
        "url",
    )
    assert {url: results[url]["verdict"] for url in expected} == expected


def test_mean_probability_matches_base_rate_for_uninformative_urls(spark):
    urls = generate_urls(6, 3000, "aa", "test")
    labelled = [(url, BLOCK if i % 4 == 0 else ALLOW) for i, url in enumerate(urls)]
    model = train(table(spark, "url string, verdict string", labelled))
    unseen_df = make_urls_df(spark, generate_urls(7, 300, "aa", "test"))
    mean = score(unseen_df, model).select(avg("block_probability")).first()[0]
    assert mean == pytest.approx(0.25, abs=0.05)


def reference_log_ratio(labelled):
    """Fit character trigram models and return a function giving a URL's mean log-likelihood ratio."""
    counts_by_context = {}
    for url, verdict in labelled:
        text = f"\x02\x02{url}\x03"
        for i, length in product(range(2, len(text)), range(3)):
            counts_by_context.setdefault(text[i - length : i], Counter())[
                verdict, text[i]
            ] += 1

    def smoothed_prob(verdict, context, character):
        backoff_prob = (
            smoothed_prob(verdict, context[1:], character) if context else 1 / 256
        )
        context_counts = counts_by_context.get(context, Counter())
        char_counts = Counter(
            {char: n for (label, char), n in context_counts.items() if label == verdict}
        )
        if not char_counts or context_counts.total() < 3:
            return backoff_prob
        return (char_counts[character] + len(char_counts) * backoff_prob) / (
            char_counts.total() + len(char_counts)
        )

    def log_ratio(url):
        text = f"\x02\x02{url}\x03"
        ngrams = [(text[i : i + 2], text[i + 2]) for i in range(len(url) + 1)]
        return fmean(
            math.log(smoothed_prob(BLOCK, *ngram) / smoothed_prob(ALLOW, *ngram))
            for ngram in ngrams
        )

    return log_ratio


def test_counts_scores_and_calibration_match_python_reference(spark):
    rng = Random(9)
    urls = generate_rule_matching_urls()[200:400] + [
        f"https://{rng.getrandbits(30):x}.test/" for _ in range(9)
    ]
    urls += generate_urls(10, 30, "aa", "invalid")
    labelled_df = apply_rules(make_urls_df(spark, urls), RULES)
    model = train(labelled_df, max_context=2)
    rows = (
        labelled_df.select(xxhash64("url").alias("lot"), "url", "verdict")
        .sort("lot")
        .collect()
    )
    first_per_class = {row.verdict: row for row in reversed(rows)}.values()
    held_out = [row for row in rows if row.lot % 5 == 0 and row not in first_per_class]
    log_ratio = reference_log_ratio(row[1:] for row in rows if row not in held_out)

    test_df = make_urls_df(spark, ["https://kasch.example/ü😀", "", *urls[::9]])
    broadcast_scores, join_scores = (
        collect_by_id(score(test_df, model, limit), "url") for limit in (10**6, 20)
    )
    assert broadcast_scores == join_scores
    assert all(
        row["log_ratio"] == pytest.approx(log_ratio(url))
        for url, row in broadcast_scores.items()
    )

    # At the optimum, residuals against Platt's targets are orthogonal to the constant and the log ratios.
    class_counts = Counter(row.verdict for row in held_out)
    targets = {
        BLOCK: (class_counts[BLOCK] + 1) / (class_counts[BLOCK] + 2),
        ALLOW: 1 / (class_counts[ALLOW] + 2),
    }
    ratios = [round(log_ratio(row.url), 3) for row in held_out]
    fitted_probs = (
        1 / (1 + math.exp(-model.slope * ratio - model.intercept)) for ratio in ratios
    )
    residuals = [
        targets[row.verdict] - prob for row, prob in zip(held_out, fitted_probs)
    ]
    assert [sum(residuals), math.sumprod(residuals, ratios)] == pytest.approx(
        [0, 0], abs=1e-4
    )


def test_trains_on_single_example_class_and_allows_url_at_threshold(spark):
    candidates_df = make_urls_df(spark, generate_urls(1, 40, "aa", "test"))
    (allowed_url,) = candidates_df.where(xxhash64("url") % 5 == 0).first()
    unmatched_url = "https://schungach.example/pfenerung"
    pages_df = make_urls_df(
        spark, [allowed_url, *generate_urls(2, 50, "bb", "invalid"), unmatched_url]
    )
    result = collect_by_id(filter_urls(pages_df, RULES), "url")[unmatched_url]
    assert result["verdict"] == BLOCK
    at_threshold_df = filter_urls(
        pages_df, RULES, threshold=result["block_probability"]
    )
    assert collect_by_id(at_threshold_df, "url")[unmatched_url]["verdict"] == ALLOW


def test_handles_null_and_duplicate_urls_and_conflicting_columns(spark):
    urls = [*generate_rule_matching_urls(), None, "", *["https://kalo.example/"] * 3]
    results = collect_dicts(
        filter_urls(
            with_conflicting_columns(
                make_urls_df(spark, urls), "host", "verdict", "gram"
            ),
            RULES,
        )
    )
    assert len(results) == len(urls)
    assert {row["verdict"] for row in results} == {ALLOW, BLOCK}
    assert len({row["block_probability"] for row in results if not row["url"]}) == 1
    assert {row["gram"] for row in results} == {"mine"}


def test_allows_unmatched_urls_when_training_data_lacks_a_class(spark):
    urls = [*generate_urls(8, 20, "bb", "invalid"), "https://schung.example/"]
    result = collect_by_id(filter_urls(make_urls_df(spark, urls), RULES), "url")[
        urls[-1]
    ]
    assert (result["verdict"], result["block_probability"]) == (ALLOW, None)
    assert filter_urls(make_urls_df(spark, []), RULES).count() == 0
