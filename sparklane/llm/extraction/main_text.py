"""Extract the main text of web pages, removing menus, sidebars, notices, adverts, forms and reader comments.

A bidirectional LSTM classifies each block with the whole page as context. It needs no manual labels and is trained on
a bounded sample of the corpus, using weak labels from unambiguous markup and synthetic pages built from the sample's
paragraphs. Extraction then runs in a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.llm.extraction import lstm
from sparklane.llm.extraction.blocks import parse_html
from sparklane.llm.extraction.features import build_block_features, infer_weak_labels
from sparklane.llm.extraction.layouts import generate_labelled_page
from sparklane.llm.extraction.lstm import BiLstm
from sparklane.llm.frames import bounded_sample, text_or_empty, with_arrow_columns
from sparklane.llm.words import iter_text_slices

_HTML_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training data limits, model size and number of mini-batches for the block classifier."""

    sample_pages: int = 200
    max_page_bytes: int = 256 << 10
    max_page_blocks: int = 150
    drawn_pages: int = 2500
    units: int = 24
    steps: int = 500
    seed: int = 0


def train(pages_df: DataFrame, training: TrainingConfig = TrainingConfig()) -> BiLstm:
    """Train a block classifier on the `html` column. If no page is usable, train on synthetic pages only."""
    sample_df = bounded_sample(
        pages_df.select(text_or_empty("html").alias("html")),
        "html",
        training.sample_pages,
    )
    parsed_pages = [
        parse_html(row.html)
        for row in sample_df.filter(
            F.octet_length("html") <= training.max_page_bytes
        ).collect()
    ]
    labelled_pages = [
        (page, infer_weak_labels(page)) for page in parsed_pages if page.blocks
    ]
    paragraphs = [
        block.text
        for page, labels in labelled_pages
        for block in compress(page.blocks, labels != 0)
    ]
    rng = Random(training.seed)
    synthetic_pages = (
        generate_labelled_page(paragraphs, rng) for _ in range(training.drawn_pages)
    )
    short_pages = [
        (page, labels)
        for page, labels in labelled_pages
        if len(labels) <= training.max_page_blocks
    ]
    examples = [
        (build_block_features([page]), labels)
        for source in (short_pages, synthetic_pages)
        for page, labels in source
    ]
    return lstm.fit(examples, training.units, training.steps, training.seed)


def extract_main_text(pages_df: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add a `text` column with the `html` blocks that `labeller` classifies as main text, one per line in page order.

    Character references are decoded and whitespace within a block is collapsed. Null or empty HTML and pages without
    main text produce an empty string. Rows are processed independently, so duplicate rows get the same text and empty
    input returns no rows. There is no limit on page length or nesting depth. An existing `text` column is replaced.
    """
    return with_arrow_columns(
        pages_df,
        partial(_extract_batch, labeller),
        text_or_empty("html"),
        text="string",
    )


def _extract_batch(labeller: BiLstm, htmls: pa.Array) -> list[pa.Array]:
    texts = []
    for chunk in iter_text_slices(htmls, _HTML_BATCH_SIZE):
        pages = [parse_html(html) for html in chunk.to_pylist()]
        lengths = np.array([len(page.blocks) for page in pages])
        main_text_masks = np.split(
            labeller.probabilities(build_block_features(pages), lengths) >= 0.5,
            lengths.cumsum(),
        )
        texts += (
            "\n".join(block.text for block in compress(page.blocks, mask))
            for page, mask in zip(pages, main_text_masks)
        )
    return [pa.array(texts, pa.string())]
