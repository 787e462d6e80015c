"""Mix sources to target weights, using fixed-length token blocks distributed across shards.

Each source's documents are concatenated and split into blocks. Each output shard samples how many
of its slots go to each source. A source's slots are mapped to its blocks by a pseudorandom
permutation that changes every epoch, and blocks are joined to slots by index. Only positions are
shuffled until the final step, large sources are distributed like any other, and results are
deterministic. The implementation uses only the DataFrame API.

Tokens are words split on ASCII whitespace. A null text has no tokens, a null source is treated as
a regular source, duplicate rows are separate documents, and empty input gives an empty mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    expr,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from flowtally.functions.columns import named, sums
from flowtally.llm.words import SPACE, WORD
from flowtally.operators.joins import hot_keys, join_null_safe, join_skewed
from flowtally.operators.ordering import rank_all, with_running_aggregate
from flowtally.sources.scratch import scratch_table, scratch_table_with_metrics

_SHUFFLE_STEPS = 24
_SLOTS_PER_CHUNK = 1_024

# Identifies distinct rows and gives each source's documents a pseudorandom order.
_ROW_HASH = "struct(xxhash64(doc_id, source, text), xxhash64(doc_id, source IS NULL))"


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of 0 .. `size` - 1 seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size and
    needs no lookup table.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - position, size)
        should_swap = xxhash64(key, step, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_STEPS)), index.cast("long"), swap_or_not
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, in code point order, nulls last."""
    ranked = rank_all(documents.select("source").distinct(), [asc_nulls_last("source")])
    weight = lit([float(weight) for weight in weights])[
        (col("position") - 1) % len(weights)
    ]
    return ranked.select("source", *named(weight=weight))


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` by allocating `share` times the total `source_size` by `weight`.

    Targets are capped at `max_epochs` times the source size. The excess is redistributed to the
    other sources by weight until none exceeds its cap.
    """
    cap = f"{max_epochs!r}D * source_size"
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = f"{cap} < {scale!r}D * weight"
        capped_count, next_scale = sources.selectExpr(
            f"count_if({is_capped})",
            f"""try_divide({share!r}D * sum(source_size) - sum(if({is_capped}, {cap}, 0)),
                           sum(if({is_capped}, 0, weight)))""",
        ).first()
        if capped_count == prev_capped_count or next_scale is None:
            return sources.withColumn(
                "target", expr(f"least({cap}, {scale!r}D * weight)")
            )
        scale = max(scale, next_scale)
        prev_capped_count = capped_count


def _with_quotas(targets: DataFrame, block_size: int) -> DataFrame:
    """Add each source's `blocks` and `full_blocks` counts, and the `quota` closest to its target."""
    full_epochs = "coalesce(floor(try_divide(target, source_size)), 0)"
    remainder = f"(target - {full_epochs} * source_size)"
    extra_blocks = f"least(full_blocks, bigint(round({remainder} / {block_size})))"
    is_full_epoch_closer = (
        f"source_size - {remainder} < abs({extra_blocks} * {block_size} - {remainder})"
    )
    return targets.selectExpr(
        "*",
        f"(source_size + {block_size - 1}) div {block_size} AS blocks",
        f"source_size div {block_size} AS full_blocks",
    ).selectExpr(
        "*",
        f"{full_epochs} * blocks + if({is_full_epoch_closer}, blocks, {extra_blocks}) AS quota",
    )


def _sample_slot_counts(
    sources: DataFrame, total_slots: int, shard_size: int, seed: int
) -> DataFrame:
    """Sample the number of `slots` for each `source` in each `shard`.

    Each slot samples a source with probability proportional to its quota. Sampling is without
    replacement, so a shard's counts are multinomial conditional on the whole mix meeting its quotas.
    """
    quotas = sources.where("quota > 0").select("source", "quota")
    chunks = with_running_aggregate(
        quotas, "end", "sum", "quota", order=["source"]
    ).selectExpr(
        "source",
        "end",
        f"explode(sequence(end - quota, end - 1, {_SLOTS_PER_CHUNK})) AS first",
    )
    slot_indices = chunks.repartition(
        sources.sparkSession.sparkContext.defaultParallelism
    ).selectExpr(
        "source",
        f"explode(sequence(first, least(first + {_SLOTS_PER_CHUNK}, end) - 1)) AS ticket",
    )
    slot = permute(col("ticket"), lit(total_slots), lit(seed))
    return (
        slot_indices.withColumn("slot", slot)
        .groupBy("source", *named(shard=f"slot div {shard_size:d}"))
        .agg(*named(slots="count(*)"))
    )


def _fill_slots(counts: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Number each source's slots across shards and map them to its blocks, epoch by epoch."""
    offsets = with_running_aggregate(
        counts, "end", "sum", "slots", order=["shard"], within=["source"]
    )
    index = col("index")
    full_blocks = col("full_blocks")
    block = when(
        index < full_blocks, permute(index, full_blocks, col("key"))
    ).otherwise(index)
    return (
        join_skewed(scratch_table(offsets), sources, "source")
        .repartition(counts.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("*", "explode(sequence(end - slots, end - 1)) AS draw")
        .selectExpr("*", "draw div blocks AS epoch", "draw % blocks AS index")
        .selectExpr("*", f"xxhash64({seed:d}, source, epoch) AS key")
        .select("shard", "source", "epoch", *named(block=block))
    )


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan, stored as three metadata tables without document text.

    `sources` has each source's `source_size`, `target` and block `quota`. `layout` has each
    document's `size` and its `start` offset within its source. `slots` assigns each selected
    (`source`, `epoch`, `block`) to a `shard`.
    """

    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_size: int

    def spans(self) -> DataFrame:
        """Return one span per document in each slot: `taken` words starting at `first_word`."""
        block_size = self.block_size
        explode_blocks = f"explode(sequence(start div {block_size}, (start + size - 1) div {block_size})) AS block"
        span_start = f"greatest(start, block * {block_size})"
        span_end = f"least(start + size, (block + 1) * {block_size})"
        span_cols = named(
            first_word=f"int({span_start} - start)",
            taken=f"int({span_end} - {span_start})",
        )
        doc_spans = (
            self.layout.where("size > 0")
            .selectExpr("*", explode_blocks)
            .select("*", *span_cols)
        )
        return join_null_safe(self.slots, doc_spans, ["source", "block"], "inner")

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `source`, `size`, `source_size`, `target` and words `taken`."""
        word_counts = self.spans().groupBy("row").agg(*sums("taken"))
        doc_stats = join_skewed(self.layout, self.sources, "source")
        return doc_stats.join(word_counts, "row", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return the mix with the same columns as the `documents` it was planned from.

        A document has one row for each epoch that samples any part of it. `text` holds the sampled
        spans, with a newline at each gap, and `n_chars`, if present, is set to that text's length.
        """
        span_texts = """transform(spans, (span, number) -> concat(
            if(number > 0 AND spans[number - 1].block + 1 < span.block, '\\n', ''),
            array_join(slice(words, span.first_word + 1, span.taken), '')))"""
        sampled_docs = self._with_words(
            documents, ["epoch"], f"{SPACE}*{WORD}{SPACE}*"
        ).select("document", *named(text=f"array_join({span_texts}, '')"))
        updated_doc = col("document").withField("text", col("text"))
        if n_chars_type := dict(documents.dtypes).get("n_chars"):
            updated_doc = updated_doc.withField(
                "n_chars", length("text").cast(n_chars_type)
            )
        return sampled_docs.select(updated_doc.alias("document")).select("document.*")

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Return training blocks with `shard`, `position` in the shard, `source`, `epoch` and `tokens`."""
        slot_keys = ["shard", "source", "epoch", "block"]
        span_tokens = "struct(start, slice(words, first_word + 1, taken) AS tokens)"
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64(*slot_keys), *slot_keys
        )
        return (
            self._with_words(documents, [], WORD)
            .selectExpr("document.source", "start", "words", "inline(spans)")
            .groupBy(*slot_keys)
            .agg(
                *named(
                    tokens=f"flatten(sort_array(collect_list({span_tokens})).tokens)"
                )
            )
            .select(
                "shard",
                *named(position=row_number().over(shard_window)),
                *slot_keys[1:],
                "tokens",
            )
        )

    def _with_words(
        self, documents: DataFrame, split_by: list[str], pattern: str
    ) -> DataFrame:
        """Return each sampled document's sorted `spans`, its full row as `document`, and its `words`."""
        span = "struct(first_word, taken, block, epoch, shard)"
        doc_spans = (
            self.spans()
            .groupBy("row", "row_hash", "start", *split_by)
            .agg(*named(spans=f"sort_array(collect_list({span}))"))
        )
        # Duplicate rows have the same text, so any one of them can supply it for all their spans.
        texts = documents.select(*named(row_hash=_ROW_HASH, document="struct(*)"))
        texts = texts.dropDuplicates(["row_hash"])
        if skewed_keys := hot_keys(self.layout, "row_hash"):
            joined = join_skewed(
                doc_spans, texts, "row_hash", how="inner", hot=skewed_keys
            )
        else:
            # This join reuses the partitioning from dropDuplicates, so texts are not shuffled again.
            joined = doc_spans.join(texts, "row_hash")
        # Exploding a single-element array avoids re-tokenizing the text for every span.
        return joined.selectExpr(
            "*",
            f"explode(array(regexp_extract_all(document.text, r'{pattern}', 0))) AS words",
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    block_size: int = 128,
    shard_size: int = 4_096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the token count of `documents` (`doc_id`, `text`, `source`).

    `weights` has one `weight` per `source`; sources missing from it are excluded. Each source comes
    within half a block of its target and is exhausted before any of it is repeated. `shard_size` is
    measured in blocks. Only a source's last block can be partial, and it comes last in each epoch.
    """
    word_count = f"bigint(coalesce(regexp_count(text, r'{WORD}'), 0))"
    metadata_cols = named(
        row_hash=_ROW_HASH, size=word_count, row="monotonically_increasing_id()"
    )
    sizes = scratch_table(documents.select("doc_id", "source", *metadata_cols))
    # The row id only breaks ties between duplicates, and lets a large group of them span several tasks.
    offsets = with_running_aggregate(
        sizes, "end", "sum", "size", order=["row_hash", "row"], within=["source"]
    )
    layout = scratch_table(offsets.selectExpr(*sizes.columns, "end - size AS start"))

    totals = sizes.groupBy("source").agg(*named(source_size="sum(size)"))
    weighted = join_null_safe(
        totals, weights.select("source", "weight"), ["source"], "left"
    )
    targets = compute_source_targets(
        scratch_table(weighted.fillna({"weight": 0})), share, max_epochs
    )
    sources, metrics = scratch_table_with_metrics(
        _with_quotas(targets, block_size), slots="coalesce(sum(quota), 0)"
    )

    counts = _sample_slot_counts(sources, metrics["slots"], shard_size, seed)
    return MixPlan(
        sources, layout, scratch_table(_fill_slots(counts, sources, seed)), block_size
    )
