"""Mix sources to target weights by entropy balancing, using only built-in Spark functions.

A document's sampling *rate* is its expected number of copies. The rates minimize the KL divergence from one copy per
document, subject to each source's token target and a cap on copies. The solution is an exponential tilt,
``min(max_copies, exp(tilt * size))``, where a source's tilt is the dual variable of its token constraint. Newton's
method solves for the tilts with one aggregation per iteration, and systematic rounding converts rates to copy counts.
Documents with the same source and size share a rate, so the iterations run on a size histogram. For rounding, they are
ranked by hash within hash-range buckets (``lane``), which spreads skewed groups over all tasks without changing ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.llm.frames import (
    broadcast_if_small,
    salt_and_count_keys,
    pack_rows,
    stored,
    unpack_rows,
    word_count,
)
from mainwatch.operators.joins import null_safe_join

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4
_ROUNDING_OFFSETS = tuple((step + 0.5) / 32 for step in range(32))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(cycle))[position % len(cycle)])
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    token_fraction: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The token budget, ``token_fraction`` of all tokens, is allocated to sources in proportion to their ``weight``. Each
    source is capped at ``max_copies`` times its own size, and the excess is redistributed to the others. ``size`` is a
    document's token count and defaults to its word count. Returns ``docs`` with ``size``, ``source_size``, ``target``,
    ``rate`` and ``copies`` added, replacing existing columns with those names. A source's token count differs from its
    target by less than its longest document plus 0.01% of the target.

    A null source is treated as its own source, and sources without a positive weight get no copies. A null or empty
    text has size 0 and keeps one copy if its source has a positive target. There is no limit on document size.
    Documents of equal size are ordered by a hash of their columns, so results are deterministic. Duplicate rows are
    planned individually. Empty input produces empty output.
    """
    planned = _compute_copy_counts(
        docs,
        weights,
        word_count() if size is None else size,
        token_fraction,
        max_copies,
    )
    return unpack_rows(planned, "size", "source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    token_fraction: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated according to the copy count from ``plan_mix``."""
    planned = _compute_copy_counts(
        docs, weights, word_count(), token_fraction, max_copies
    )
    return unpack_rows(
        planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _compute_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    token_fraction: float,
    max_copies: int,
) -> DataFrame:
    if token_fraction < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    salted, counts = salt_and_count_keys(_assign_hash_buckets(docs, size), "lane")
    buckets = counts.select(
        "lane", F.col("rows").alias("members"), "lane.source", "lane.size"
    )
    histogram = stored(
        buckets.groupBy("source", "size").agg(F.sum("members").alias("documents"))
    )
    tilts = _solve_tilts(
        histogram, _targets(histogram, weights, token_fraction, max_copies), max_copies
    )
    rates = null_safe_join(histogram, broadcast_if_small(tilts), ["source"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    strata = stored(_add_rounding_offsets(rates).drop("tilt", "low", "high", "settled"))

    row_offset = F.sum("members").over(
        Window.partitionBy("source", "size").orderBy("lane")
    ) - F.col("members")
    bucket_offsets = null_safe_join(
        buckets.withColumn("before", row_offset),
        broadcast_if_small(strata),
        ["source", "size"],
    )
    # The sort-merge join and the row_number window share a single shuffle of the documents.
    joined = salted.join(bucket_offsets.hint("merge"), "lane")
    position = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("lane").orderBy("draw"))
        - 1
    )
    extra_copy = _count_integer_crossings(
        F.col("start") + F.col("position") * (F.col("rate") % 1), F.col("rate") % 1
    )
    copies = F.least(F.floor("rate") + extra_copy, F.lit(max_copies)).cast("int")
    return joined.withColumn("position", position).withColumn("copies", copies)


def _assign_hash_buckets(docs: DataFrame, size: Column) -> DataFrame:
    """Pack each row with its hash (``draw``) and bucket key (``lane``): its source, size and hash range index."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.xxhash64(
        *(name for name in ("doc_id", "text") if name in docs.columns)
    )
    range_index = F.shiftright(F.shiftright(row_hash, 32) * num_partitions, 32).alias(
        "number"
    )
    num_tokens = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    return pack_rows(
        docs,
        lane=F.struct("source", num_tokens, range_index, F.lit(0).alias("share")),
        draw=row_hash,
    )


def _targets(
    histogram: DataFrame, weights: DataFrame, token_fraction: float, max_copies: int
) -> DataFrame:
    """Compute each source's token target by water-filling: its weight times a common level, capped at its capacity."""
    sizes = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = null_safe_join(
        sizes,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    capacity = F.col("source_size") * float(max_copies)
    fill_order = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    global_window = Window.partitionBy()
    preceding = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    # Each row's level assumes that exactly the preceding sources are at capacity. This never overestimates and is
    # exact for one row, so the maximum is the true level.
    tokens_left = token_fraction * F.sum("source_size").over(
        global_window
    ) - F.coalesce(F.sum(capacity).over(preceding), F.lit(0))
    weight_left = F.sum(weight).over(global_window) - F.coalesce(
        F.sum(weight).over(preceding), F.lit(0)
    )
    with_levels = sources.withColumn(
        "level",
        F.when(weight > 0, F.try_divide(tokens_left, weight_left)).otherwise(0.0),
    )
    target = F.least(capacity, weight * F.max("level").over(global_window))
    return with_levels.select("source", "source_size", target.alias("target"))


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("target") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual with Newton's method. The gradient is a source's expected token count minus its target.

    Steps are taken on the log of the token count, where they are nearly exact. ``low`` and ``high`` bracket the
    solution, and a step that would leave the bracket falls back to bisection.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    size = F.col("size").cast("double")
    tokens = F.col("tokens")
    # At the maximum tilt, even a one-token document reaches max_copies.
    max_tilt = math.log(max_copies) + 1
    at_capacity = target >= F.col("source_size") * float(max_copies)
    min_tilt = F.least(F.log(F.try_divide("target", "source_size")), F.lit(0.0)) - 1
    initial_state = {
        "tilt": F.when(at_capacity, max_tilt).otherwise(0.0),
        "low": min_tilt,
        "high": F.lit(max_tilt),
    }
    state = stored(targets.withColumns(initial_state))
    rate = _sampling_rate(max_copies)
    for _ in range(_MAX_ITERATIONS):
        joined = null_safe_join(histogram, broadcast_if_small(state), ["source"])
        sums = joined.groupBy("source", "source_size", "target", *initial_state).agg(
            F.sum(F.col("documents") * size * rate).alias("tokens"),
            F.sum(
                F.when(rate < max_copies, F.col("documents") * size * size * rate)
            ).alias("curvature"),
        )
        converged = F.abs(tokens - target) <= _TOLERANCE * target
        low = F.when(tokens < target, tilt).otherwise(F.col("low"))
        high = F.when(tokens > target, tilt).otherwise(F.col("high"))
        newton = tilt + F.log(F.try_divide(target, tokens)) * F.try_divide(
            tokens, "curvature"
        )
        next_tilt = (
            F.when(converged, tilt)
            .when((low < newton) & (newton < high), newton)
            .otherwise((low + high) / 2)
        )
        updated = sums.withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "settled": converged}
        )
        state = stored(updated.drop("tokens", "curvature"))
        if state.filter(~F.col("settled")).count() == 0:
            return state
    raise ArithmeticError(f"The rates did not settle in {_MAX_ITERATIONS} iterations")


def _count_integer_crossings(start: Column, length: Column) -> Column:
    return F.floor(start + length) - F.floor(start)


def _add_rounding_offsets(strata: DataFrame) -> DataFrame:
    """Add the systematic rounding offset (``start``) for each source and size.

    The fractional parts of the rates are summed cumulatively, longest documents first, and a document whose interval
    crosses an integer gets an extra copy. Each source uses the candidate shift that brings its token count closest to
    the target. A source with n tokens has fewer than sqrt(2n) distinct sizes, which bounds the window partitions.
    """
    span = F.col("documents") * (F.col("rate") % 1)
    source_window = Window.partitionBy("source")
    with_starts = strata.withColumn(
        "start", F.sum(span).over(source_window.orderBy(F.desc("size"))) - span
    )
    candidates = with_starts.withColumn(
        "shift", F.explode(F.lit(list(_ROUNDING_OFFSETS)))
    )
    copies = F.col("documents") * F.floor("rate") + _count_integer_crossings(
        F.col("start") + F.col("shift"), span
    )
    abs_error = F.abs(F.sum(copies * F.col("size")) - F.max("target"))
    errors = candidates.groupBy("source", "shift").agg(abs_error.alias("miss"))
    best_shifts = errors.groupBy("source").agg(
        F.min(F.struct("miss", "shift"))["shift"].alias("shift")
    )
    return (
        null_safe_join(with_starts, best_shifts, ["source"])
        .withColumn("start", F.col("start") + F.col("shift"))
        .drop("shift")
    )
