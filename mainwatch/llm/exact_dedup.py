"""Find identical texts by Grace hashing, comparing their complete content.

Each reading task first merges the copies it meets, so a text that fills a third of the corpus is shuffled a few times
per task and no more. The shuffle is the first level of partitioning. Each task then fills an open-addressing table; if
its distinct texts outgrow the table, it deals them into spill files by another hash, and treats each file the same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainwatch.llm.frames import doc_id, stored, whole_text
from mainwatch.llm.storage import open_location
from mainwatch.llm.words import small_batches
from mainwatch.operators.joins import salted_join
from mainwatch.operators.ordering import with_row_id
from mainwatch.session import scratch_path, ship_package

TABLE_BYTES = 64 * 1024 * 1024

_FAN_OUT = 16
_BYTES_PER_RECORD = 200
_BATCH_BYTES = 1024 * 1024
_RECORDS = pa.schema(
    [("text", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())]
)
_RECORD_COLUMNS = "text binary, keep_id long, group_size long"


class Record(NamedTuple):
    """Some rows with the same text: their largest id and their number."""

    text: bytes
    keep_id: int | None
    group_size: int


def distinct_texts(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Each distinct ``text``, with ``keep_id``, the largest id that has it, and ``group_size``.

    Null counts as the empty text. A task holds about ``table_bytes`` of text at a time, or one text if that is larger.
    """
    ship_package(docs.sparkSession)
    one = F.lit(1).cast("long")
    records = docs.select(whole_text().cast("binary"), doc_id(), one).toDF(
        *_RECORDS.names
    )
    combined = records.mapInArrow(partial(_combine, table_bytes), _RECORD_COLUMNS)
    finish = partial(_deduplicate, table_bytes, scratch_path(docs.sparkSession))
    groups = combined.repartition(F.xxhash64("text")).mapInArrow(
        finish, _RECORD_COLUMNS
    )
    return groups.withColumn("text", F.col("text").cast("string"))


def mark_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """A row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal only if identical, however long; null counts as empty. Of equal texts exactly one row is kept, the
    one with the largest id: a null id only if the group has no other, and one of several rows with that id. Other
    columns are ignored, and an empty table gives an empty one.
    """
    digest = F.sha2(whole_text(), 256).alias("text_sha256")
    copied = distinct_texts(docs, table_bytes).filter(F.col("group_size") > 1)
    groups = stored(
        copied.select(F.struct(digest, "keep_id").alias("keeper"), "group_size")
    )
    # A row's own number lets even wholly identical rows be salted, and tells which one of them stays.
    rows = stored(with_row_id(docs.select(doc_id(), digest)))
    keeper = F.struct("text_sha256", F.col("doc_id").alias("keep_id")).alias("keeper")
    firsts = rows.groupBy(keeper).agg(F.min("id").alias("kept_row"))
    keepers = groups.join(firsts.hint("merge"), "keeper").select(
        "keeper.*", "group_size", "kept_row"
    )
    return salted_join(rows, keepers, ["text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("kept_row", "id") == F.col("id")).alias("kept"),
        "text_sha256",
    )


class ContentTable:
    """An open-addressing table with linear probing. A hash only chooses the slot; equality is that of all bytes."""

    def __init__(self) -> None:
        self._slots: list[Record | None] = [None] * 16
        self._count = self._bytes = 0

    def fill(self, records: Iterator[Record], limit: int) -> bool:
        """Add records until two or more distinct ones exceed ``limit`` bytes; returns whether all were added."""
        for record in records:
            self._add(record)
            if self._bytes > limit and self._count > 1:
                return False
        return True

    def drain(self) -> Iterator[Record]:
        """Hand over the records, letting go of each."""
        while self._slots:
            if record := self._slots.pop():
                yield record

    def _add(self, record: Record) -> None:
        slot = self._find(record.text)
        if known := self._slots[slot]:
            largest = max(
                (
                    found
                    for found in (known.keep_id, record.keep_id)
                    if found is not None
                ),
                default=None,
            )
            self._slots[slot] = Record(
                known.text, largest, known.group_size + record.group_size
            )
            return
        self._slots[slot] = record
        self._count += 1
        self._bytes += len(record.text) + _BYTES_PER_RECORD
        if 2 * self._count > len(self._slots):
            records, self._slots = self._slots, [None] * (4 * len(self._slots))
            for moved in filter(None, records):
                self._slots[self._find(moved.text)] = moved

    def _find(self, text: bytes) -> int:
        slot = xxhash.xxh3_64_intdigest(text) % len(self._slots)
        while (record := self._slots[slot]) and record.text != text:
            slot = (slot + 1) % len(self._slots)
        return slot


def grace_hash(
    records: Iterator[Record], table_bytes: int, scratch: str, level: int = 1
) -> Iterator[Record]:
    """Merge all records with equal texts, spilling into a new folder in ``scratch`` if they do not fit the table."""
    table = ContentTable()
    if table.fill(records, table_bytes):
        yield from table.drain()
        return
    files, folder = open_location(f"{scratch}/{uuid.uuid4().hex}")
    files.create_dir(folder)
    paths = [f"{folder}/{bucket}.arrows" for bucket in range(_FAN_OUT)]
    try:
        with ExitStack() as stack:
            sinks = [
                stack.enter_context(files.open_output_stream(path, compression="zstd"))
                for path in paths
            ]
            writers = [
                stack.enter_context(pa.ipc.new_stream(sink, _RECORDS)) for sink in sinks
            ]
            for some in _in_chunks(chain(table.drain(), records)):
                buckets = [[] for _ in writers]
                for record in some:
                    buckets[
                        xxhash.xxh3_64_intdigest(record.text, seed=level) % _FAN_OUT
                    ].append(record)
                for writer, bucket in zip(writers, buckets, strict=True):
                    writer.write_batch(_as_batch(bucket))
        for path in paths:
            with files.open_input_stream(path, compression="zstd") as spilled:
                yield from grace_hash(
                    _records(pa.ipc.open_stream(spilled)),
                    table_bytes,
                    scratch,
                    level + 1,
                )
    finally:
        files.delete_dir(folder)


def _combine(
    table_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge what copies fit the table together, passing its records on whenever it is full."""
    records, finished = _records(batches), False
    while not finished:
        table = ContentTable()
        finished = table.fill(records, table_bytes)
        yield from map(_as_batch, _in_chunks(table.drain()))


def _deduplicate(
    table_bytes: int, scratch: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(
        _as_batch, _in_chunks(grace_hash(_records(batches), table_bytes, scratch))
    )


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in small_batches(batches):
        yield from map(Record, *(column.to_pylist() for column in batch.columns))


def _in_chunks(records: Iterable[Record]) -> Iterator[list[Record]]:
    chunk, size = [], 0
    for record in records:
        chunk.append(record)
        size += len(record.text) + _BYTES_PER_RECORD
        if size >= _BATCH_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _as_batch(records: list[Record]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(_RECORDS)))
