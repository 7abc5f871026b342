"""Spark entry points for main-text extraction: train on a sample, then label every page."""

from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, octet_length, pmod, xxhash64

from meterflow.llm.arrays import iter_chunks
from meterflow.llm.frames import valid_text
from meterflow.llm.html.blocks import parse_page
from meterflow.llm.html.examples import LayoutGenerator, self_labelled
from meterflow.llm.html.labeller import BlockLabeller

SAMPLE_PAGES = 256
MAX_SAMPLE_PAGE_BYTES = 200_000
LAYOUT_PAGES = 3000
EPOCHS = 8

_MIN_PROSE_WORDS = 8
_FALLBACK_PROSE = (
    "Some plain words stand in for prose here. They fill a paragraph. " * 8
)


def train_labeller(
    pages_df: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    layout_pages: int = LAYOUT_PAGES,
    epochs: int = EPOCHS,
    seed: int = 0,
) -> BlockLabeller:
    """Train a block labeller on a bounded sample of the ``html`` column.

    Pages are sampled by content hash and deduplicated, so the sample does not depend on
    partitioning. If there are no usable pages, the labeller is trained on synthetic pages only.

    Args:
        pages_df: Pages to sample training data from.
        sample_pages: Maximum number of pages to collect, each at most ``MAX_SAMPLE_PAGE_BYTES``.
        layout_pages: Number of synthetic pages to generate from the sampled prose.
        epochs: Number of training epochs.
        seed: Random seed for sampling, layout generation and weight initialization.
    """
    html = valid_text("html")
    content_hash = xxhash64(lit(seed), html)
    sample = (
        pages_df.where(
            pmod(content_hash, lit(max(pages_df.count(), 1))) < 4 * sample_pages
        )
        .where(octet_length(html).between(1, MAX_SAMPLE_PAGE_BYTES))
        .select(html.alias("html"))
        .distinct()
        .orderBy(content_hash)
        .take(sample_pages)
    )
    pages = [parse_page(row.html) for row in sample]
    texts = (block.text for page in pages for block in page.blocks)
    paragraphs = [text for text in texts if text.count(" ") >= _MIN_PROSE_WORDS] or [
        _FALLBACK_PROSE
    ]
    generator = LayoutGenerator(paragraphs, seed)
    examples = [example for example in map(self_labelled, pages) if example]
    return BlockLabeller(
        examples + [generator.example() for _ in range(layout_pages)], epochs, seed
    )


def extract_main_text(pages_df: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a ``text`` column containing the main-text blocks of ``html``, one per line.

    Character references are decoded and whitespace within each block is collapsed. Pages that are
    null, empty or have no main text produce an empty string. Malformed HTML is parsed on a
    best-effort basis, invalid UTF-8 is replaced with U+FFFD, and pages are never truncated by length
    or depth. Blocks exactly on the decision boundary are excluded.

    Rows are processed independently without a shuffle, so duplicate rows get identical results and
    empty input gives empty output. An existing ``text`` column is replaced; others are preserved.
    """

    @arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        text_chunks = []
        for chunk in iter_chunks(html_batch):
            pages = [parse_page(html) for html in chunk.to_pylist()]
            main_blocks = map(
                compress, (page.blocks for page in pages), labeller.labels(pages)
            )
            page_texts = [
                "\n".join(block.text for block in blocks) for blocks in main_blocks
            ]
            text_chunks.append(pa.array(page_texts, pa.string()))
        return pa.concat_arrays(text_chunks)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return pages_df.withColumn(
        "text", extract_text.asNondeterministic()(valid_text("html"))
    )
