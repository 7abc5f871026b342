"""Tests for text statistics against a pure-Python reference, and for each line filtering rule."""

import re
from collections import Counter
from random import Random

from meterflow.llm.quality import (
    BOILERPLATE_PHRASES,
    COUNT_COLUMNS,
    MENU_LABELS,
    QualityRules,
    assess_quality,
)
from meterflow.llm.queries import document_quality
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_paragraph,
    collect_dicts,
    read_sample_rows,
    with_conflicting_columns,
)

# Synthetic boilerplate and spam lines, mapped to their expected rejection reasons.
BAD_LINES = {
    "Home | News | Sport | About us": "navigation",
    "Start » Garden » Tools": "navigation",
    "Read more...": "navigation",
    "© 2020 Example. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "BUY!! NOW!! CHEAP!! PILLS!!": "overpunctuated",
    "a# b$ c% d& e.": "overpunctuated",
    "shoes cheap shoes best shoes online": "unpunctuated",
}


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_counts_match_reference(spark):
    rng = Random(6)
    fragments = [
        "a ",
        "b ",
        "A ",
        "😀",
        "#",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x0c",
        "<b> ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    texts += [
        None,
        "",
        "x x x",
        "x x x x",
        "la " * 100_000,
        generate_paragraph(rng, 10_000),
    ]
    rows_by_id = collect_by_id(assess_quality(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        counts = reference_counts(text or "")
        assert [rows_by_id[doc_id][name] for name in COUNT_COLUMNS] == counts
        assert rows_by_id[doc_id]["base_failed"] == (
            counts[0] < 50 or 2 * counts[4] > counts[0]
        )
        assert not (rows_by_id[doc_id]["base_failed"] and rows_by_id[doc_id]["kept"])


def reference_rejection_reason(line):
    n_separators = len(re.findall("[|>»›·•](?: |$)", line))
    if n_separators >= 2 and len(line) <= 30 * n_separators:
        return "navigation"
    if re.sub(r"^\W+|\W+$", "", line).lower() in MENU_LABELS:
        return "navigation"
    if len(line) <= 200 and any(
        phrase in line.lower() for phrase in BOILERPLATE_PHRASES
    ):
        return "boilerplate"
    n_symbol_runs = len(re.findall("[#*$%&|<>!?=~^]{2,}", line))
    if (
        n_symbol_runs >= max(2, len(line) / 25)
        or len(re.findall("[#*$%&|<>]", line)) > len(line) / 4
    ):
        return "overpunctuated"
    last_chars = (word.rstrip("\"'”»)]")[-1:] for word in line.split())
    return None if set(last_chars) & set(".!?…:") or "。" in line else "unpunctuated"


def test_line_filtering_matches_reference(spark):
    rng = Random(17)
    fragments = [
        *BAD_LINES,
        "Next",
        "HOME",
        " | ",
        "!! ",
        ". ",
        '." ',
        "#",
        "語。",
        "да ",
        "3.5",
    ]

    def generate_line():
        noise = "".join(rng.choices(fragments, k=rng.randint(0, 4)))
        return noise + generate_paragraph(rng, rng.choice([0, 0, 0, 1, 4]))

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(400)
    ]
    rows_by_id = collect_by_id(
        assess_quality(make_documents(spark, texts), QualityRules(min_words=5))
    )
    for doc_id, text in enumerate(texts):
        classified_lines = [
            (line, reference_rejection_reason(line) if line.strip() else None)
            for line in text.split("\n")
        ]
        n_removed_chars = sum(len(line) for line, reason in classified_lines if reason)
        within_removal_limit = 100 * n_removed_chars <= 30 * (
            len(text) - text.count("\n")
        )
        assert rows_by_id[doc_id]["removals"] == [
            reason for _, reason in classified_lines if reason
        ]
        assert rows_by_id[doc_id]["clean_text"] == "\n".join(
            line for line, reason in classified_lines if not reason
        )
        assert rows_by_id[doc_id]["kept"] == (
            within_removal_limit and not rows_by_id[doc_id]["base_failed"]
        )


def test_preserves_non_english_prose(spark):
    # Synthetic sentences.
    lines = [
        "Компания Next открыла новый магазин в центре города.",
        "他点击了 Home 按钮。然后页面就打开了。",
        "Το κουμπί Menu ανοίγει τις ρυθμίσεις.",
        "یہ ایک مکمل جملہ ہے۔",
        "ประโยคภาษาไทยไม่มีจุดท้ายประโยค",
        "Er sagte: „Das genügt.“",
    ]
    rows_by_id = collect_by_id(assess_quality(make_documents(spark, lines)))
    assert [rows_by_id[doc_id]["clean_text"] for doc_id in range(len(lines))] == lines


def test_removes_bad_lines_and_preserves_prose(spark):
    body = f"{generate_paragraph(Random(7), 8)}\n\nIt costs $5 & is 10% off. It lacks its last full stop"
    rows_by_id = collect_by_id(
        assess_quality(make_documents(spark, [f"{line}\n{body}" for line in BAD_LINES]))
    )
    for doc_id, reason in enumerate(BAD_LINES.values()):
        assert (rows_by_id[doc_id]["removals"], rows_by_id[doc_id]["clean_text"]) == (
            [reason],
            body,
        )
        assert rows_by_id[doc_id]["kept"]


def test_max_lost_percent_is_inclusive(spark):
    texts = ["Stays..\nbad", "Stays..\nbad1"]
    rows_by_id = collect_by_id(
        assess_quality(
            make_documents(spark, texts), QualityRules(min_words=1, max_lost_percent=30)
        )
    )
    assert [
        (rows_by_id[doc_id]["lost_chars"], rows_by_id[doc_id]["kept"])
        for doc_id in (0, 1)
    ] == [(3, True), (4, False)]


def test_filter_decisions_match_quality_labels(spark, sample_dir):
    rows_by_id = collect_by_id(document_quality(spark, sample_dir))
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if rows_by_id[row["doc_id"]]["n_words"] >= 50
    ]
    assert sum(
        rows_by_id[row["doc_id"]]["kept"] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [generate_paragraph(Random(8), 6)]), "kept", "lines"
    )
    first, second = collect_dicts(assess_quality(docs_df.union(docs_df)))
    assert first == second
    assert (first["kept"], first["lines"], first["odd.name"]) == (True, "mine", "mine")
    assert assess_quality(make_documents(spark, [])).count() == 0
