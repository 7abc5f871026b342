"""Tests for PII recognizers against reference regexes, and for discovery of injected identifiers.

All addresses, numbers and keys here are synthetic.
"""

import re
from random import Random

import pytest
from pyspark.sql.functions import col

from meterflow.llm.pii import (
    DISCOVERED_KIND,
    AcceptanceCriteria,
    propagate_trust,
    find_personal_data,
    redact,
)
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_paragraph,
    collect_dicts,
    table,
    with_conflicting_columns,
)

CARD = "4111 1111 1111 1111"


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def plain_spans(text):
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def collect_discovered_values(result_df):
    spans = (
        (row["text"], span) for row in collect_dicts(result_df) for span in row["spans"]
    )
    return {
        text[span["start"] : span["end"]]
        for text, span in spans
        if span["kind"] == DISCOVERED_KIND
    }


def test_recognizers_match_reference_regexes(spark):
    rng = Random(13)
    fragments = [
        *"@.-_ +(\n",
        "a",
        "😀é",
        "1",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        CARD,
        "+1 (555) 01",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    rows_by_id = collect_by_id(find_personal_data(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            span
            for span in rows_by_id[doc_id]["spans"]
            if span["kind"] in REFERENCE_RULES
        ] == plain_spans(text)


def test_trust_propagates_from_seeds_through_patterns(spark):
    rng = Random(14)
    local_numbers = [f"555-01{i}0" for i in range(4)]
    mentions = [f"call +1 202 555 01{i:02}" for i in range(20)]
    mentions += [f"call {number}" for number in local_numbers]
    # The "pager:" pattern matches no seeds, so it relies on values discovered through "call".
    mentions += [f"pager: {number}" for number in (*local_numbers, "PG-77812")]
    # A common word must not become a context pattern, no matter how many seeds it precedes.
    mentions += [f"the u{i}@example.org" for i in range(9)] + [
        "the 2024-01-15",
        "the end. " * 999,
    ]
    mentions += [f"order 99{i}1234" for i in range(9)] + ["order u1@example.org"] * 50
    texts = [
        f"{generate_paragraph(rng, 1)} {mention} {generate_paragraph(rng, 1)}"
        for mention in mentions
    ]
    assert collect_discovered_values(
        find_personal_data(make_documents(spark, texts))
    ) == {*local_numbers, "PG-77812"}


def test_trust_propagation_matches_reference(spark):
    rng = Random(18)
    values_by_pattern = {
        f"pattern {i}": {str(max(0, 3 * i + rng.randint(-9, 3))) for _ in range(12)}
        for i in range(25)
    }
    seeds = [str(i) for i in range(8)]
    trust_scores, n_previous, n_iterations = dict.fromkeys(seeds, 1.0), 0, 0
    while len(trust_scores) > n_previous:
        previous_scores, n_previous, n_iterations = (
            dict(trust_scores),
            len(trust_scores),
            n_iterations + 1,
        )
        for values in values_by_pattern.values():
            known_scores = [
                previous_scores[value] for value in values if value in previous_scores
            ]
            confidence = sum(known_scores) / (len(values) + 1)
            if len(known_scores) >= 3 and confidence >= 0.13:
                trust_scores |= {
                    value: max(confidence, trust_scores.get(value, 0))
                    for value in values
                }
    assert n_iterations > 2 and len(trust_scores) < len(
        set().union(*values_by_pattern.values())
    )

    edges = [
        (pattern, value)
        for pattern, values in values_by_pattern.items()
        for value in values
    ]
    result_df = propagate_trust(
        table(spark, "pattern string, value string", edges),
        table(spark, "value string", zip(seeds)),
        AcceptanceCriteria(min_confidence=0.13),
    )
    assert dict(result_df.collect()) == pytest.approx(trust_scores)


def test_discovers_handles_in_same_context_as_emails(spark):
    contacts = [*(f"u{i}@example.org" for i in range(9)), "@kalomi", "nuta_wahi"]
    texts = [f"Contact {contact} today" for contact in contacts] + [
        "Set max_size or @override here"
    ]
    assert collect_discovered_values(
        find_personal_data(make_documents(spark, texts))
    ) == set(contacts[-2:])


def test_uses_known_values_as_seeds(spark):
    numbers = [f"KD-1000{i}" for i in range(6)]
    docs_df = make_documents(
        spark, [f"Customer {number}" for number in numbers] + ["Model XR-20001"]
    )
    known_values_df = table(
        spark, "value string", [(number,) for number in numbers[:4]]
    )
    assert collect_discovered_values(
        find_personal_data(docs_df, known_values_df)
    ) == set(numbers)


def test_redacts_detected_spans(spark):
    cases = {
        "😀 a@b.cd\ufeff and 10.0.0.1": "😀 [EMAIL]\ufeff and [IP]",
        "1.2.3.4@example.org!": "[EMAIL]!",
        f'{CARD}, key "{"0f" * 20}"': '[CARD], key "[SECRET]"',
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    result_df = find_personal_data(make_documents(spark, cases))
    assert (
        dict(result_df.select("text", redact(col("text"), col("spans"))).collect())
        == cases
    )


def test_handles_very_long_texts(spark):
    texts = [
        "a" * 500_000 + " 1",
        "1 " * 200_000,
        "x@y" + ".z" * 100_000,
        "é u@v.w" * 30_000,
    ]
    result_df = find_personal_data(make_documents(spark, texts))
    rows_by_id = collect_by_id(
        result_df.withColumn("text", redact(col("text"), col("spans")))
    )
    assert [len(rows_by_id[doc_id]["spans"]) for doc_id in range(4)] == [
        0,
        0,
        1,
        30_000,
    ]
    assert rows_by_id[3]["text"] == "é [EMAIL]" * 30_000


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "to a@b.cd"),
        (1, "to a@b.cd"),
        (1, "a@b.cd"),
        (None, "a@b.cd e@f.gh"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "spans", "key", "value"
    )
    result_rows = collect_dicts(find_personal_data(docs_df))
    assert len(result_rows) == len(rows)
    assert all(row["spans"] == plain_spans(row["text"] or "") for row in result_rows)
    assert {(row["key"], row["value"]) for row in result_rows} == {("mine", "mine")}


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents(spark, [])).count() == 0
