"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from collections import Counter
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from flowtally.functions.columns import named
from flowtally.llm.block_features import block_features
from flowtally.llm.crf import Chain, ChainCrf, fit_crf
from flowtally.llm.html_blocks import extract_leaf_blocks
from flowtally.llm.tasks import map_slices, sliced_udf, text_or_empty


def _label_blocks(texts: list[str], main_text: str) -> list[bool]:
    """Return whether each block is part of the main text.

    Sequence alignment distinguishes a heading from the same text repeated in a menu.
    """
    labels = [False] * len(texts)
    alignment = SequenceMatcher(None, texts, main_text.split("\n"), autojunk=False)
    for start, _, size in alignment.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels


def _build_training_examples(pages: pa.RecordBatch) -> dict:
    chains, labels = [], []
    for html, main_text in zip(
        pages["text"].to_pylist(), pages["main_text"].to_pylist()
    ):
        blocks = extract_leaf_blocks(html)
        chains.append(block_features(blocks))
        labels.append(_label_blocks([block.text for block in blocks], main_text))
    return {
        "chain": pa.array(chains, pa.list_(pa.list_(pa.string()))),
        "labels": pa.array(labels, pa.list_(pa.bool_())),
    }


def _drop_rare_features(chains: list[Chain], min_pages: int) -> list[Chain]:
    page_counts = Counter(name for chain in chains for name in set().union(*chain))
    vocabulary = {
        name
        for name, count in page_counts.items()
        if count >= min(min_pages, len(chains))
    }
    return [
        [[name for name in features if name in vocabulary] for features in chain]
        for chain in chains
    ]


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2_000, min_pages: int = 3
) -> ChainCrf:
    """Fit a model on at most `max_pages` full pages, sampled by a hash of their content.

    A page's `main_text` has one line per block to keep, in the format `extract_main_text` returns.
    Rows with a null `html` or `main_text` are ignored. If none remain, the model extracts nothing.
    A feature must occur on at least `min_pages` pages, to avoid overfitting to one page's class names.
    """
    sample = (
        labelled_pages.where("html IS NOT NULL AND main_text IS NOT NULL")
        .select(
            *named(text=text_or_empty("html"), main_text=text_or_empty("main_text"))
        )
        .orderBy(xxhash64("text", "main_text"))
        .limit(max_pages)
    )
    schema = "chain ARRAY<ARRAY<STRING>>, labels ARRAY<BOOLEAN>"
    examples = map_slices(sample, _build_training_examples, schema).toArrow()
    chains = _drop_rare_features(examples["chain"].to_pylist(), min_pages)
    return fit_crf(chains, examples["labels"].to_pylist())


def main_text(html: str, model: ChainCrf) -> str:
    blocks = extract_leaf_blocks(html)
    return "\n".join(
        block.text for block in compress(blocks, model.decode(block_features(blocks)))
    )


def extract_main_text(
    pages: DataFrame, model: ChainCrf, output: str = "text"
) -> DataFrame:
    """Add the main text extracted from each row's full `html`, replacing any column named `output`.

    The text has one line per block that the model keeps, in page order, with character references
    decoded and whitespace, including `<br>`, collapsed. It is empty if the HTML is null, empty or
    has no such block. Malformed markup is parsed as far as a browser would render it.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, model) for html in html_batch.to_pylist()], pa.string()
        )

    extract_udf = sliced_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn(output, extract_udf(text_or_empty("html")))
