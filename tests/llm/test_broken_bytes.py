"""Tests that operators tolerate invalid UTF-8. The test text is deliberately corrupted."""

from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit

from meterflow.llm import bpe, chat, jaccard, language, pii, quality, urls, warc
from tests.llm.support import generate_paragraph

INVALID_UTF8 = (
    generate_paragraph(Random(1), 6).encode() + b" \xff\xc3 Write to a@b.cd now."
)
DECODED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def docs(spark):
    text = lit(INVALID_UTF8).cast("string").alias("text")
    return spark.range(2, numPartitions=1).select(col("id").alias("doc_id"), text)


def test_text_operators_handle_invalid_utf8(docs, vocabulary):
    assert (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).first().text
        == DECODED_TEXT
    )
    model = language.train(docs.withColumn("lang", lit("aa")))
    assert language.identify_language(docs, model).first().lang_pred == "aa"
    assert quality.assess_quality(docs).first().kept
    assert jaccard.drop_near_duplicates(docs).count() == 1
    redacted_df = pii.find_personal_data(docs).select(
        pii.redact(col("text"), col("spans"))
    )
    assert redacted_df.first()[0] == DECODED_TEXT.replace("a@b.cd", "[EMAIL]")


def test_chat_url_and_warc_operators_handle_invalid_utf8(spark, docs, tmp_path):
    turns = docs.selectExpr("doc_id AS conv_id", "0 AS turn", "'user' AS role", "text")
    assert DECODED_TEXT in chat.format_chats(turns).first().text

    url = concat(lit("x://"), "doc_id", lit("/"), "text").alias("url")
    pages = docs.select(col("doc_id").alias("page_id"), url, col("text").alias("html"))
    rules = [urls.UrlRule(urls.ALLOW, "0"), urls.UrlRule(urls.BLOCK, "1")]
    assert urls.filter_urls(pages, rules).where("block_probability > 0").count() == 2

    warc.write_packages(pages, str(tmp_path))
    responses = warc.read_packages(spark, str(tmp_path)).where(
        "record_type = 'response'"
    )
    assert responses.first().payload == INVALID_UTF8
