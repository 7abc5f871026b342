"""Named queries that run each corpus operator on a full table in a data directory.

When an operator's output is as large as the corpus, the query returns counts and digests that can
be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
)

from meterflow.llm import (
    bpe,
    chat,
    collocations,
    html,
    jaccard,
    language,
    packing,
    pii,
    quality,
    search,
    urls,
    vector_codes,
    warc,
)
from meterflow.llm.frames import (
    broadcast_if_small,
    materialize,
    with_struct_fields,
    workspace,
)
from meterflow.llm.vectors import quantize
from meterflow.llm.vocabulary import Vocabulary
from meterflow.sources.inputs import input_path
from meterflow.sources.scratch import create_scratch_folder

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)
CONTACT_KINDS = ("email", "ip", "card", "phone")
QUERY_EVERY = 100
LANGUAGE_FOLDS = 5
SEARCH_SCALE, CODE_SCALE = 1024, 4096
PHRASES_PER_LANGUAGE = 2000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet using its stored schema."""
    return spark.read.parquet(input_path(data_dir, table))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return jaccard.similarity_components(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    vocabulary = Vocabulary.load(tokenizer)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded.select("doc_id", "ids"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("text")).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs as allowed or blocked, by rule or by similarity to rule-matched URLs."""
    classified = urls.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed from the output."""
    formatted = chat.assemble_conversations(chat.format_chats(turns))
    parsed = struct(
        chat.parse_turns(col("text")).alias("turns"),
        chat.extract_loss_text(col("segments")).alias("learned"),
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return with_struct_fields(formatted, parsed).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        _sha256(col("learned")).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "is_valid",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("vector", quantize(col("embedding"), SEARCH_SCALE))
    return search.top_k(vectors, vectors.where(col("vec_id") % QUERY_EVERY == 0))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html.extract_main_text(pages, html.train_labeller(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into mixed-source 2,048-token sequences and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    return with_checksums(packing.pack(docs, Vocabulary.load(tokenizer))).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Return packed chunks with a CRC-32 checksum of their token IDs."""
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = "doc_tokens", "sequence_id", "offset"
    return chunks.select(
        "doc_id", "start", "length", checksum, *position_cols, "source", "ids"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for those in ``CONTACT_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CONTACT_KINDS
        ),
        _sha256(serialize_spans(filter_spans(*CONTACT_KINDS))).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS
    predictions = language.identify_language(
        docs, language.train(docs.where(fold != 0))
    )
    return predictions.select(
        "doc_id", (fold == 0).alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes quality filtering."""
    assessed = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return assessed.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "lost_chars"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring collocations of two to five words for each language."""
    phrases = collocations.frequent_phrases(read_table(spark, data_dir, "documents"))
    return collocations.top_n_per_language(
        collocations.collocations(phrases), PHRASES_PER_LANGUAGE
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 8-byte code, its quantization error and its label's total error."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vector = quantize(col("embedding"), CODE_SCALE).alias("vector")
    with workspace(spark) as persist_result:
        # Wrap the label in a struct to make the join null-safe.
        labelled = embeddings.select("vec_id", struct("label").alias("label"), vector)
        vectors = materialize(labelled).dropna(subset="vector")
        codebooks = vector_codes.train(vectors)
        encoded = persist_result(vector_codes.encode(vectors, codebooks).drop("vector"))
    label_errors = materialize(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return encoded.join(broadcast_if_small(label_errors), "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return their record and payload metadata."""
    payload_cols = "payload_bytes", "payload_digest"
    with workspace(spark) as persist_result:
        folder = create_scratch_folder(spark)
        warc.write_packages(read_table(spark, data_dir, "pages"), folder)
        archived = warc.read_packages(spark, folder)
        metadata = archived.select(
            "page_id", *payload_cols, "record_type", "record_id", "refers_to_id"
        )
        return persist_result(
            warc.with_originals(metadata, "page_id", *payload_cols).select(
                "page_id",
                *(
                    coalesce(name, f"original.{name}").alias(name)
                    for name in payload_cols
                ),
                "record_type",
                col("original.page_id").alias("refers_to"),
            )
        )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
