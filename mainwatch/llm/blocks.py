"""Look up corpus-wide counts for every word or shingle without creating a Spark row for each.

Documents are hash-partitioned once into blocks of a few megabytes. Each block deduplicates and sorts its hashes, then
sends each hash range, packed into one row, to the bucket that owns it. A bucket receives its range from all blocks and
responds to each in request order. Responses therefore need no keys, and a hot key shared by a third of the corpus
still costs only one entry per block. Block assignment depends only on row content, so Spark can recompute any stage
after losing an executor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mainwatch.llm.arrays import from_binary, run_offsets, to_binary
from mainwatch.session import ship_package

BLOCK_BYTES = 6 * 1024 * 1024

_BYTES_PER_ROW = 64
_BLOCKS_PER_BUCKET = 2


@dataclass(frozen=True)
class DistributedLookup:
    """One request/response round between blocks and buckets.

    ``ask`` takes a block and the responses to earlier lookups. It returns sorted 64-bit hashes, which determine the
    bucket, followed by the request arrays, with the dtypes in ``question``. It must not depend on row order.
    ``answer`` takes those arrays, concatenated across all blocks, and returns one array of dtype ``reply``.
    """

    ask: Callable[..., tuple[np.ndarray, ...]]
    question: Sequence[type]
    answer: Callable[..., np.ndarray]
    reply: type


def map_blocks(
    docs: DataFrame,
    lookups: Sequence[DistributedLookup],
    finalize_fn: Callable[..., pa.Table],
    schema: str | StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run the lookups in order, then apply ``finalize_fn`` to each block and its responses. Text is shuffled only once."""
    spark = docs.sparkSession
    ship_package(spark)
    total_bytes = (
        docs.agg(F.sum(F.octet_length("text").cast("long") + _BYTES_PER_ROW)).first()[0]
        or 0
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    blocks = docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    ).repartition("block")
    response_dfs: list[DataFrame] = []

    def apply_to_blocks(
        func: Callable[..., pa.Table], output_schema: str | StructType
    ) -> DataFrame:
        if not response_dfs:
            return blocks.groupBy("block").applyInArrow(
                lambda block: func(block), output_schema
            )
        dtypes = [lookup.reply for lookup in lookups[: len(response_dfs)]]
        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, response_dfs).repartition("block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, responses: func(block, *_decode_responses(responses, dtypes)),
            output_schema,
        )

    for lookup_index, lookup in enumerate(lookups):
        payload_schema = ", ".join(
            f"array{index} binary" for index in range(len(lookup.question))
        )
        request_df = apply_to_blocks(
            _make_request_fn(lookup, math.ceil(num_blocks / _BLOCKS_PER_BUCKET)),
            f"block long, bucket long, {payload_schema}",
        )
        response_df = request_df.groupBy("bucket").applyInArrow(
            _make_response_fn(lookup), "block long, bucket long, reply binary"
        )
        response_dfs.append(
            response_df.withColumn("turn", F.lit(lookup_index)).repartition("block")
        )
    return apply_to_blocks(finalize_fn, schema)


def _make_request_fn(
    lookup: DistributedLookup, num_buckets: int
) -> Callable[..., pa.Table]:
    def build_requests(block: pa.Table, *responses: np.ndarray) -> pa.Table:
        hashes, *arrays = lookup.ask(block, *responses)
        bucket_ids = ((hashes >> 32) * num_buckets >> 32).view(np.int64)
        offsets = run_offsets(bucket_ids)
        columns = {
            "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
            "bucket": bucket_ids[offsets[:-1]],
        }
        for index, (array, dtype) in enumerate(
            zip(arrays, lookup.question, strict=True)
        ):
            columns[f"array{index}"] = to_binary(
                array.astype(dtype, copy=False), offsets
            )
        return pa.table(columns)

    return build_requests


def _make_response_fn(lookup: DistributedLookup) -> Callable[[pa.Table], pa.Table]:
    def build_responses(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("block")
        decoded = [
            from_binary(bucket[f"array{index}"], dtype)
            for index, dtype in enumerate(lookup.question)
        ]
        arrays, offsets = zip(*decoded, strict=True)
        response = to_binary(
            lookup.answer(*arrays).astype(lookup.reply, copy=False), offsets[0]
        )
        return bucket.select(["block", "bucket"]).append_column("reply", response)

    return build_responses


def _decode_responses(
    responses: pa.Table, dtypes: Sequence[type]
) -> Iterator[np.ndarray]:
    for lookup_index, dtype in enumerate(dtypes):
        yield from_binary(
            responses.filter(pc.equal(responses["turn"], lookup_index)).sort_by(
                "bucket"
            )["reply"],
            dtype,
        )[0]


def sum_over_partitions(
    df: DataFrame,
    aggregate_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Return the element-wise sum of the vectors that ``aggregate_fn`` computes for each partition.

    Executors sum the vectors slice by slice, so the driver collects one vector regardless of the partition count.
    """
    ship_package(df.sparkSession)
    slice_size = max(
        math.ceil(
            length / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ),
        256,
    )

    def emit_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = np.append(np.arange(0, length, slice_size), length)
        vector = aggregate_fn(batches).astype(np.float64).ravel()
        yield pa.record_batch(
            {"start": offsets[:-1], "values": to_binary(vector, offsets)}
        )

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(
                batch["start"].to_pylist(), batch["values"].to_pylist(), strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(values)
        for start, values in sums.items():
            yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    schema = "start long, values binary"
    total = np.zeros(length)
    for start, values in (
        df.mapInArrow(emit_slices, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
        .collect()
    ):
        total[start : start + slice_size] = np.frombuffer(values)
    return total
