"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.chain_crf import ChainCRF, fit_crf
from fieldledger.llm.corpus import prepare_for_arrow
from fieldledger.llm.html_blocks import TextBlock, extract_leaf_blocks

MAX_TRAINING_PAGES = 2_000


def train(labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> ChainCRF:
    """Train a CRF on up to ``max_pages`` values of ``html``, sampled by hash.

    Labels come from the markup: text is main content if its nearest block-level ancestor with a ``data-main``
    attribute sets it to anything but "0". That attribute is never used as a feature. Null and empty pages are
    ignored, and duplicate pages are kept. Raises ``ValueError`` if the input contains no text.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_type = pa.struct(
            {
                "features": pa.list_(pa.string()),
                "follows_sibling": pa.bool_(),
                "is_main": pa.bool_(),
            }
        )
        for batch in batches:
            pages = [
                [tuple(block[1:]) for block in extract_leaf_blocks(html)]
                for html in _decode_html(batch["html"])
            ]
            yield pa.record_batch(
                {"key": batch["key"], "blocks": pa.array(pages, pa.list_(block_type))}
            )

    sample = (
        labelled_pages.where("html != ''")
        .select(F.xxhash64("html").alias("key"), "html")
        .orderBy("key")
    )
    schema = "key long, blocks array<struct<features: array<string>, follows_sibling: boolean, is_main: boolean>>"
    pages = (
        sample.limit(max_pages)
        .mapInArrow(extract_features, schema)
        .toArrow()
        .sort_by("key")["blocks"]
    )
    return fit_crf(
        [[TextBlock("", **block) for block in page] for page in pages.to_pylist()]
    )


def html_to_main_text(html: str | None, model: ChainCRF) -> str:
    blocks = extract_leaf_blocks(html)
    return " ".join(
        block.text for block, is_main in zip(blocks, model.decode(blocks)) if is_main
    )


def extract_main_text(pages: DataFrame, model: ChainCRF) -> DataFrame:
    """Add or replace the ``text`` column with the main content blocks of ``html``, space-separated in page order.

    Character references are decoded and whitespace is collapsed. Scripts, styles and hidden elements are skipped.
    There is no limit on page length or depth. Null or empty pages, and pages with no main content, yield an empty
    string. All rows are processed regardless of id, other columns are preserved, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract(html_array: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html, model) for html in _decode_html(html_array)],
            pa.string(),
        )

    return prepare_for_arrow(pages).withColumn(
        "text", extract(F.col("html").cast("string"))
    )


def _decode_html(html_array: pa.Array) -> Iterator[str]:
    return (
        html.as_py().decode(errors="replace")
        for html in html_array.cast(pa.large_binary()).fill_null(b"")
    )
