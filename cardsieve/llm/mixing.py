"""Mix sources by target weight into blocks with a fixed word count, using only Spark SQL.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. Sample how many slots of each output shard go to each source. Sampling is multinomial, conditioned on the source
   totals: shards vary as they would with independent draws, but the mix meets its word targets exactly.
3. Number each source's slots across shards and map them to its blocks with a new pseudorandom permutation for each
   pass (*epoch*) over the source. Blocks are sampled without replacement within an epoch.
4. Join slots to blocks on the block index.

Permutations are computed on the fly, with no storage or sorting. Each source's running total is computed in buckets,
so a source that dominates the corpus does not cause partition skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.llm import corpus
from cardsieve.llm.words import NON_SPACE
from cardsieve.operators.relational import attach
from cardsieve.storage import scratch

_SWAP_ROUNDS = 16
_BUCKETS_PER_PARTITION = 8
_TICKETS_PER_ROW = 1 << 14
# Wrap the source in an array to get a null-safe join key.
_POOL = "array(string(source)) AS pool"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        share: Size of the mix as a multiple of the corpus size.
        max_epochs: Maximum number of passes over any source.
        block_words, shard_blocks: Words per block and blocks per output shard.
    """

    share: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the share must not be negative, and epochs, blocks and shards must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """Assignment of document spans to the output blocks of a mix.

    Attributes:
        sizes: One row per document with ``doc_id``, ``source`` and ``size``.
        targets: One row per ``source`` with ``source_size`` and ``target``, in words.
        spans: One row per sampled span. Each maps ``n_words`` words of ``doc_id``, starting at ``first_word``, to word
            offset ``at`` in the block at ``shard`` and ``slot``, and records the block's ``source`` and ``epoch``.
    """

    sizes: DataFrame
    targets: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and number of words ``taken``, counting repeats.

        Each row also includes the ``source_size`` and ``target`` of the document's source.
        """
        sampled = self.spans.groupBy("doc_id").agg(*exprs("sum(n_words) AS taken"))
        targets = self.targets.selectExpr(_POOL, "source_size", "target")
        return attach(
            attach(self.sizes.selectExpr("*", _POOL), targets, "pool"),
            sampled,
            "doc_id",
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the training sequences, with columns ``shard``, ``slot``, ``source`` and ``words``."""
        doc_spans = self.spans.groupBy("doc_id").agg(
            *exprs(
                "collect_list(struct(shard, slot, source, at, first_word, n_words)) AS spans"
            )
        )
        tokens = self._rows_with(docs, doc_spans).selectExpr(
            "spans", f"{_extract_matches(f'{NON_SPACE}+')} AS words"
        )
        part = "struct(s.shard, s.slot, s.source, struct(s.at, slice(words, s.first_word + 1, s.n_words) AS w) AS part)"
        parts = tokens.selectExpr(f"inline(transform(spans, s -> {part}))")
        ordered_words = "flatten(sort_array(collect_list(part)).w) AS words"
        return parts.groupBy("shard", "slot", "source").agg(*exprs(ordered_words))

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix with the columns of ``docs``, one row per document and epoch in which it is sampled.

        The text is unchanged if the epoch samples the whole document. Otherwise it is trimmed to the sampled words,
        preserving their whitespace, and ``n_chars`` is recomputed if that column is present.
        """
        epoch_spans = self.spans.groupBy("doc_id", "epoch").agg(
            *exprs(
                "sum(n_words) AS taken",
                "sort_array(collect_list(struct(first_word, n_words))) AS spans",
            )
        )
        spaced_words = _extract_matches(rf"{NON_SPACE}+[\x20\x09-\x0D]*")
        sampled = (
            "flatten(transform(spans, s -> slice(words, s.first_word + 1, s.n_words)))"
        )
        trimmed = f"if(taken < size, transform(array({spaced_words}), words -> array_join({sampled}, ''))[0], NULL)"
        rows = self._rows_with(docs, epoch_spans).selectExpr(
            "row", f"{trimmed} AS shortened"
        )
        overrides = {
            "text": "coalesce(shortened, row.text)",
            "n_chars": "coalesce(length(shortened), row.n_chars)",
        }
        columns = [
            exprs(overrides[name])[0] if name in overrides else rows["row"][name]
            for name in docs.columns
        ]
        return rows.select(columns).toDF(*docs.columns)

    def _rows_with(self, docs: DataFrame, doc_spans: DataFrame) -> DataFrame:
        """Deduplicate documents and join them to their spans and sizes.

        Keeps the same row as ``compute_document_sizes``. The texts are shuffled once, by ``doc_id``.
        """
        rows = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row").where(
            "doc_id IS NOT NULL"
        )
        order = "xxhash64(row.text, row.source) DESC, xxhash64(to_json(row))"
        rows = rows.selectExpr(
            "*", f"row_number() OVER (PARTITION BY doc_id ORDER BY {order}) AS place"
        )
        return rows.where("place = 1").join(
            doc_spans.join(self.sizes.drop("source"), "doc_id"), "doc_id"
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and word count (``size``).

    Words are split on ASCII whitespace, and null text has size 0. Rows are deduplicated by ``doc_id``, using a hash as
    a deterministic tiebreaker. Rows with a null ID cannot be referenced and are dropped. A null source is treated as a
    separate source.
    """
    size = f"bigint(coalesce(regexp_count(string(text), r'{NON_SPACE}+'), 0))"
    rows = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"struct(xxhash64(text, source), string(source) AS source, {size} AS size) AS row",
    )
    deduplicated = (
        rows.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*exprs("max(row) AS row"))
    )
    return scratch.materialize(deduplicated.select("doc_id", "row.source", "row.size"))


def assign_weights_round_robin(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    weights_array = f"array({', '.join(f'{float(weight)}D' for weight in weights)})"
    weight_index = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(weights)}"
    )
    return (
        sizes.select("source")
        .distinct()
        .selectExpr("source", f"{weights_array}[{weight_index}] AS weight")
    )


def mix_sources(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix in which each source contributes its target, rounded to a whole word.

    Targets are proportional to weight and capped at ``max_epochs`` times the source size. Any excess is redistributed
    until no target exceeds its cap. Empty documents and sources without a positive weight are never sampled.
    The plan is deterministic for given rows and seed, regardless of row order or partitioning.

    Args:
        sizes: Output of ``compute_document_sizes``.
        weights: Rows of ``source`` and ``weight``. Multiple weights for the same source are summed.
    """
    targets = scratch.materialize(_compute_source_targets(sizes, weights, config))
    slots = _assign_slots(_compute_shard_counts(targets, config), config)
    spans = (
        _pack_documents(sizes, config)
        .join(slots, ["pool", "block"])
        .where("at < wanted")
    )
    spans = spans.selectExpr(
        "shard",
        "slot",
        "pool[0] AS source",
        "epoch",
        "at",
        "doc_id",
        "int(first_word) AS first_word",
        "int(least(n_words, wanted - at)) AS n_words",
    )
    return MixPlan(
        sizes, targets.selectExpr("pool[0] AS source", "source_size", "target"), spans
    )


def permute_index(index: str, count: str, key: str) -> str:
    """Build a SQL expression for a pseudorandom permutation of 0 to ``count`` - 1, seeded by the 64-bit ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any count without rejection sampling.
    """
    partner = f"pmod(shiftrightunsigned(xxhash64({key}, turn), 2) - place, {count})"
    swap = (
        f"if(xxhash64({key}, turn, greatest(place, {partner})) < 0, {partner}, place)"
    )
    return f"aggregate(sequence(1, {_SWAP_ROUNDS}), bigint({index}), (place, turn) -> {swap})"


def _extract_matches(pattern: str) -> str:
    return f"regexp_extract_all(row.text, r'{pattern}', 0)"


def _block_count(word_count: str, config: MixConfig) -> str:
    return f"(({word_count}) + {config.block_words - 1}) div {config.block_words}"


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count and ``ticket`` range, with one ticket (index) per sampled block.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming a prefix of the sources is capped
    gives a lower bound on the words per unit of weight, and the largest such bound is the true level. The
    unpartitioned windows process only one row per source.
    """
    totals = sizes.groupBy(*exprs(_POOL)).agg(*exprs("sum(size) AS source_size"))
    weights = weights.groupBy(*exprs(_POOL)).agg(
        *exprs("sum(double(weight)) AS weight")
    )
    sources = totals.join(weights, "pool", "left").selectExpr(
        "pool",
        "source_size",
        "greatest(weight, 0) AS weight",
        f"if(weight > 0, source_size * {config.max_epochs}, 0) AS cap",
    )
    cap_order = "ORDER BY try_divide(cap, weight), pool"
    remaining_words = f"{float(config.share)}D * sum(source_size) OVER () - sum(cap) OVER ({cap_order}) + cap"
    remaining_weight = f"sum(weight) OVER () - sum(weight) OVER ({cap_order}) + weight"
    levels = sources.selectExpr(
        "*", f"try_divide({remaining_words}, {remaining_weight}) AS level"
    )
    targets = levels.selectExpr(
        "pool", "source_size", "least(cap, weight * max(level) OVER ()) AS target"
    )
    extra_blocks = _block_count("words % greatest(source_size, 1)", config)
    quotas = targets.selectExpr(
        "*",
        "bigint(round(target)) AS words",
        f"words div greatest(source_size, 1) * ({_block_count('source_size', config)}) + {extra_blocks} AS tickets",
    )
    return quotas.selectExpr(
        "*",
        "sum(tickets) OVER (ORDER BY pool) - tickets AS first_ticket",
        "sum(tickets) OVER () AS all_tickets",
    )


def _compute_shard_counts(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Count slots per source and shard by permuting all ticket indices and splitting them into shard-sized ranges."""
    chunks = targets.where("tickets > 0").selectExpr(
        "*", f"explode(sequence(0, tickets - 1, {_TICKETS_PER_ROW})) AS bundle"
    )
    tickets = chunks.repartition(
        corpus.get_shuffle_partitions(targets), "pool", "bundle"
    ).selectExpr(
        "*",
        f"explode(sequence(bundle, least(bundle + {_TICKETS_PER_ROW}, tickets) - 1)) AS ticket",
    )
    shard = f"{permute_index('first_ticket + ticket', 'all_tickets', f'{config.seed}L')} div {config.shard_blocks} AS shard"
    return tickets.groupBy("pool", "source_size", "words", *exprs(shard)).count()


def _assign_slots(shard_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each slot a source, epoch and block, with the source's remaining word quota at that draw (``wanted``).

    A source's partial block is always drawn last in its epoch, so only the final draw needs trimming.
    """
    offsets = shard_counts.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY pool ORDER BY shard) - count AS first_draw",
        "sum(count) OVER (PARTITION BY shard ORDER BY pool) - count AS first_slot",
        "sum(count) OVER (PARTITION BY shard) AS shard_size",
        f"{_block_count('source_size', config)} AS epoch_blocks",
        f"source_size div {config.block_words} AS full_blocks",
    )
    draws = offsets.repartition(
        corpus.get_shuffle_partitions(shard_counts), "pool", "shard"
    )
    draws = draws.selectExpr("*", "explode(sequence(0, count - 1)) AS step").selectExpr(
        "*",
        "(first_draw + step) div epoch_blocks AS epoch",
        "(first_draw + step) % epoch_blocks AS draw",
        f"xxhash64({config.seed}L, pool, epoch) AS epoch_key",
        f"xxhash64({config.seed}L, shard) AS shard_key",
    )
    slots = draws.selectExpr(
        "pool",
        "shard",
        "epoch",
        f"{permute_index('first_slot + step', 'shard_size', 'shard_key')} AS slot",
        f"if(draw < full_blocks, {permute_index('draw', 'full_blocks', 'epoch_key')}, draw) AS block",
        f"words - epoch * source_size - draw * {config.block_words} AS wanted",
    )
    return scratch.materialize(slots)


def _pack_documents(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Pack documents into fixed-size blocks, returning one row per document and block it overlaps.

    Buckets are ranges of the hash used to sort the documents, so the bucket count does not affect the layout.
    """
    bucket_bits = (
        corpus.get_shuffle_partitions(sizes) * _BUCKETS_PER_PARTITION
    ).bit_length()
    rows = sizes.where("size > 0").selectExpr(
        "doc_id",
        "size",
        _POOL,
        f"xxhash64({config.seed}L, doc_id) AS turn",
        f"shiftright(turn, {64 - bucket_bits}) AS bucket",
    )
    buckets = rows.groupBy("pool", "bucket").agg(*exprs("sum(size) AS size"))
    bucket_offset = (
        "sum(size) OVER (PARTITION BY pool ORDER BY bucket) - size AS before"
    )
    buckets = buckets.selectExpr("pool", "bucket", bucket_offset)
    running_total = "sum(size) OVER (PARTITION BY pool, bucket ORDER BY turn, doc_id)"
    doc_offsets = rows.join(buckets, ["pool", "bucket"]).selectExpr(
        "*", f"before + {running_total} - size AS start"
    )
    block_words = config.block_words
    return doc_offsets.selectExpr(
        "*",
        f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words})) AS block",
    ).selectExpr(
        "pool",
        "block",
        "doc_id",
        f"greatest(start - block * {block_words}, 0) AS at",
        f"greatest(block * {block_words} - start, 0) AS first_word",
        f"least(size - first_word, {block_words} - at) AS n_words",
    )
