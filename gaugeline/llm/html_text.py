"""Extract the main text of web pages with a trained block labeller."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .block_labels import label_pages, trained_labeller
from .html_blocks import page_blocks

PAGES_TOGETHER = 256


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars, n_blocks)`` for every row of ``pages`` (page_id, url, html).

    ``text`` joins the article's blocks in page order by an empty line.  Menus,
    headers, footers, sidebars, notices, adverts, forms and comments are left
    out.  A null or empty page, or one without an article, has an empty text.
    ``n_chars`` counts code points, ``n_blocks`` the kept blocks.
    """
    weights = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_TOGETHER):
                some = batch.slice(start, PAGES_TOGETHER)
                blocks = [page_blocks(x.as_py() or "") for x in some.column("html")]
                kept = [[b.text for b, keep in zip(page, labels, strict=True) if keep]
                        for page, labels in zip(blocks, label_pages(weights.value, blocks), strict=True)]
                texts = ["\n\n".join(x) for x in kept]
                yield pa.record_batch([some.column("page_id"), some.column("url"), pa.array(texts, pa.string()),
                                       pa.array([len(t) for t in texts], pa.int64()), pa.array([len(x) for x in kept], pa.int64())],
                                      names=["page_id", "url", "text", "n_chars", "n_blocks"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long, n_blocks long")
