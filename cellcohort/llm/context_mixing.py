"""Score texts by their code length in bits under a context-mixing language model.

A prediction depends only on the last few bytes, so Spark first counts every byte n-gram of the
corpus and all later work is done once per distinct n-gram. The model is a Spark table with the
exact counts of every context, so it grows with the corpus. Random shards of n-grams are joined to
the contexts they need. Mixers are trained online on these shards, and their parameters are averaged
(McDonald et al., 2010). The model is frozen during scoring, so a score depends only on the text and
the training corpus. The costs of frequent n-grams are broadcast, and all others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, struct

from cellcohort.functions.quoting import identifier
from cellcohort.llm.bit_mixer import ContextCounts, Mixer, hash_to_bits
from cellcohort.llm.tables import stored
from cellcohort.llm.text import prefix_sums, sanitize_text
from cellcohort.llm.workers import WorkerSingleton, limit_batch_size, make_batch_udf
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import join_skewed
from cellcohort.runtime import staged

ORDER = 5
MAX_ORDER = 6
BROADCAST_GRAMS = 2_000_000
CACHE_BITS = 21
GRAMS_PER_SHARD = 100_000
GRAMS_PER_COUNT_BATCH = 1 << 21
BYTES_PER_STEP = 1 << 17
END = b"\n"


class ContextMixingModel:
    """A byte-level context-mixing language model.

    Texts are normalized by lower-casing A to Z, collapsing whitespace and appending an end marker.
    A null or empty text becomes just the end marker. Texts are never truncated, duplicate rows are
    each counted, and only the text column is read. A model fitted on an empty table assigns a cost
    of eight bits to every byte.

    ``counts`` has a row per ``context``, with each ``byte`` and its count ``n`` in ``followers``.
    """

    def __init__(
        self,
        spark: SparkSession,
        counts: DataFrame,
        order: int,
        parameters: np.ndarray | None,
    ) -> None:
        self.counts = counts
        self.order = order
        self.parameters = parameters
        frequent = (
            self._costs(_get_frequent_grams(counts, order)).toArrow().sort_by("gram")
        )
        grams = frequent["gram"].to_numpy().view(np.uint64)
        costs = frequent["cost"].to_numpy()
        self._scorer = WorkerSingleton(spark, _Scorer, grams, costs, order)

    @classmethod
    def fit(
        cls, docs: DataFrame, text: str = "text", order: int = ORDER
    ) -> ContextMixingModel:
        """Train a model on all of ``docs``, using contexts of 0 to ``order`` bytes."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
        spark = docs.sparkSession
        limit_batch_size(spark)
        partial_counts = docs.select(sanitize_text(text).cast("binary")).mapInArrow(
            partial(_count_grams, order=order), "gram bigint, n bigint"
        )
        with staged(aggregate(partial_counts, ["gram"], "sum(n) AS n")) as grams:
            counts = stored(_count_by_context(grams, order))
            return cls(spark, counts, order, _train_mixer(grams, counts, order))

    def score(
        self, docs: DataFrame, text: str = "text", name: str = "score"
    ) -> DataFrame:
        """Append each row's score as the last column, ``name``.

        It is a struct of ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability``. The
        other columns are materialized and shuffled once. If the text is not needed afterwards, it
        is cheaper to drop it between ``start_score`` and ``finish_score``.
        """
        return self.finish_score(docs.withColumn(name, self.start_score(text)), name)

    def start_score(self, text: Column | str) -> Column:
        """Return a struct of ``n_bytes``, ``bits`` for frequent n-grams, and ``rare`` n-grams."""
        scorer = self._scorer
        return_type = "n_bytes bigint, bits double, rare array<bigint>"
        score_udf = make_batch_udf(lambda texts: scorer.get().score(texts), return_type)
        return score_udf(sanitize_text(text).cast("binary"))

    def finish_score(self, docs: DataFrame, name: str) -> DataFrame:
        """Complete the ``start_score`` result in column ``name`` by adding rare n-gram costs."""
        other_cols = [identifier(column) for column in docs.columns if column != name]
        df = docs.select(
            struct(*other_cols, lit(0)).alias("row"), f"{identifier(name)}.*"
        )
        df = stored(df.withColumn("place", monotonically_increasing_id()))
        rare = df.selectExpr("place", "explode(rare) AS gram")
        costs = self._costs(stored(rare.select("gram").distinct()))
        sums = aggregate(
            join_skewed(rare, costs, ["gram"]), ["place"], "sum(cost) AS rare_bits"
        )
        total_bits = "(bits + nvl(rare_bits, 0))"
        return df.join(sums, "place", "left").selectExpr(
            *(f"row.{column}" for column in other_cols),
            f"struct(n_bytes, {total_bits} AS bits, {total_bits} / n_bytes AS bits_per_byte, "
            f"-{total_bits} * log10(2) AS log10_probability) AS {identifier(name)}",
        )

    def _costs(self, grams: DataFrame) -> DataFrame:
        """Compute the ``cost`` in bits of each distinct ``gram``, even if unseen in training."""
        order, parameters = self.order, self.parameters

        def score_shard(shard: pa.Table, counts: ContextCounts) -> pa.Table:
            costs = Mixer(counts, order, parameters).cost(
                shard["gram"].to_numpy().view(np.uint64)
            )
            return pa.table({"gram": shard["gram"], "cost": costs.astype(np.float32)})

        return _apply_per_shard(
            grams, self.counts, order, score_shard, "gram bigint, cost float"
        )


def _explode_contexts(order: int) -> str:
    """Build SQL to explode an n-gram into contexts, each prefixed with a 1 to mark its length."""
    markers = (256**length for length in range(order + 1))
    contexts = ", ".join(
        f"(shiftright(gram, 8) & {marker - 1}L) | {marker}L" for marker in markers
    )
    return f"explode(array({contexts})) AS context"


def _count_by_context(grams: DataFrame, order: int) -> DataFrame:
    pairs = grams.selectExpr(_explode_contexts(order), "gram & 255 AS byte", "n")
    pair_counts = aggregate(pairs, ["context", "byte"], "sum(n) AS n")
    return aggregate(
        pair_counts, ["context"], "collect_list(struct(byte, n)) AS followers"
    )


def _get_frequent_grams(counts: DataFrame, order: int) -> DataFrame:
    """Return the most frequent training n-grams, within the broadcast limit."""
    grams = counts.filter(f"context >= {256**order}L").selectExpr(
        "context", "inline(followers)"
    )
    buckets = aggregate(grams, ["floor(log2(n)) AS octave"], "count(*)").collect()
    cutoffs = [
        c for c, _ in buckets if sum(n for b, n in buckets if b >= c) <= BROADCAST_GRAMS
    ]
    frequent = grams.filter(f"floor(log2(n)) >= {min(cutoffs, default=64)}")
    return frequent.selectExpr(f"shiftleft(context - {256**order}L, 8) | byte AS gram")


def _apply_per_shard(
    grams: DataFrame,
    counts: DataFrame,
    order: int,
    func: Callable[[pa.Table, ContextCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each hash shard of distinct n-grams and the counts of its contexts."""

    def process_shard(shard: pa.Table, contexts: pa.Table) -> pa.Table:
        parent_contexts = contexts["context"].take(
            pc.list_parent_indices(contexts["bytes"])
        )
        keys = (
            parent_contexts.to_numpy() << 8
            | pc.list_flatten(contexts["bytes"]).to_numpy()
        )
        occurrences = pc.list_flatten(contexts["n"]).to_numpy()
        return func(shard, ContextCounts(keys.view(np.uint64), occurrences))

    n_shards = max(1, math.ceil(grams.count() / GRAMS_PER_SHARD))
    shard_expr = f"pmod(hash(gram), {n_shards}) AS shard"
    shard_contexts = grams.selectExpr(shard_expr, _explode_contexts(order)).distinct()
    byte_counts = counts.selectExpr(
        "context",
        "CAST(followers.byte AS array<smallint>) AS bytes",
        "followers.n AS n",
    )
    shards, contexts = (
        df.repartitionById(n_shards, "shard").groupBy("shard")
        for df in (
            grams.selectExpr("*", shard_expr),
            shard_contexts.join(byte_counts, "context"),
        )
    )
    return shards.cogroup(contexts).applyInArrow(process_shard, schema)


def _train_mixer(grams: DataFrame, counts: DataFrame, order: int) -> np.ndarray | None:
    def train_shard(shard: pa.Table, shard_counts: ContextCounts) -> pa.Table:
        shard = shard.sort_by("gram")
        mixer = Mixer(shard_counts, order)
        mixer.learn(shard["gram"].to_numpy().view(np.uint64), shard["n"].to_numpy())
        return pa.table(
            {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    shard_params = _apply_per_shard(
        grams, counts, order, train_shard, "place bigint, value float"
    )
    means = (
        aggregate(shard_params, ["place"], "avg(value) AS value")
        .toArrow()
        .sort_by("place")
    )
    return means["value"].to_numpy() if len(means) else None


def _to_byte_stream(texts: pa.Array, order: int) -> tuple[bytes, np.ndarray]:
    """Return the concatenated normalized texts and their lengths.

    Each text is left-padded with end markers, which serve as its initial context.
    """
    bodies = [b" ".join(text.lower().split()) + END for text in texts.to_pylist()]
    return (END * order).join([bytes(7), *bodies]), np.array(
        [len(body) for body in bodies]
    )


def _iter_grams(
    stream: bytes, lengths: np.ndarray, order: int, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield the n-gram ending at each text byte, in batches of at most ``batch_size``."""
    windows = np.ndarray(len(stream) - 7, ">u8", stream, strides=1)
    is_text = np.ones(len(windows), bool)
    is_text[prefix_sums(lengths + order)[:-1, None] + np.arange(order)] = False
    for start in range(0, len(windows), batch_size):
        batch = slice(start, start + batch_size)
        yield (windows[batch] & np.uint64(256 ** (order + 1) - 1))[is_text[batch]]


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for grams in _iter_grams(
            *_to_byte_stream(batch[0], order), order, GRAMS_PER_COUNT_BATCH
        ):
            unique_grams, counts = np.unique(grams, return_counts=True)
            yield pa.record_batch({"gram": unique_grams.view(np.int64), "n": counts})


class _Scorer:
    """Looks up costs of the sorted frequent n-grams, with a cache to avoid repeated searches."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray, order: int) -> None:
        self._frequent = grams
        self._frequent_costs = costs
        self._order = order
        self._cache = np.zeros(
            1 << CACHE_BITS, [("gram", np.uint64), ("cost", np.float32)]
        )
        self._cache["gram"] = np.iinfo(np.uint64).max

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's length, the cost of its frequent n-grams, and its rare n-grams."""
        stream, lengths = _to_byte_stream(texts, self._order)
        batch_costs, rare_grams = [], []
        for grams in _iter_grams(stream, lengths, self._order, BYTES_PER_STEP):
            batch_costs.append(self._costs(grams))
            rare_grams.append(grams[np.isnan(batch_costs[-1])].view(np.int64))
        costs = np.concatenate(batch_costs)
        rare_indices = np.flatnonzero(np.isnan(costs))
        costs[rare_indices] = 0
        bits = np.array(
            [part.sum(dtype=float) for part in np.split(costs, lengths.cumsum()[:-1])]
        )
        offsets = np.searchsorted(rare_indices, prefix_sums(lengths))
        return pa.StructArray.from_arrays(
            [
                lengths,
                bits,
                pa.ListArray.from_arrays(offsets, np.concatenate(rare_grams)),
            ],
            ["n_bytes", "bits", "rare"],
        )

    def _costs(self, grams: np.ndarray) -> np.ndarray:
        """Return the cost of each n-gram, or NaN if it is not a frequent n-gram."""
        cached = self._cache.take(hash_to_bits(grams, CACHE_BITS))
        cache_misses = np.flatnonzero(cached["gram"] != grams)
        unique_grams, inverse = np.unique(grams[cache_misses], return_inverse=True)
        new_entries = np.empty(len(unique_grams), self._cache.dtype)
        new_entries["gram"], new_entries["cost"] = unique_grams, np.nan
        if len(self._frequent):
            indices = np.searchsorted(self._frequent[:-1], unique_grams)
            is_frequent = self._frequent[indices] == unique_grams
            new_entries["cost"][is_frequent] = self._frequent_costs[
                indices[is_frequent]
            ]
        self._cache[hash_to_bits(unique_grams, CACHE_BITS)] = new_entries
        costs = cached["cost"].copy()
        costs[cache_misses] = new_entries["cost"][inverse]
        return costs
