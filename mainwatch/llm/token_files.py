"""Write a tokenized corpus to Arrow IPC files that give a trainer zero-copy random access to any sequence.

Each file is an Arrow stream with a footer that indexes its batches. Each row is one sequence: ``input_ids`` and
``attention_mask`` are fixed-size lists, and ``documents`` lists the documents that end in it with their end offsets.
Documents are packed contiguously, and only a file's last sequence is padded. Documents never span files, so tasks do
not need to know each other's output sizes. The Parquet table ``manifest`` lists the files in order; any file it does
not list is an orphan from a failed task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mainwatch.llm.arrays import to_binary
from mainwatch.llm.frames import doc_id, text_or_empty
from mainwatch.llm.storage import resolve_filesystem
from mainwatch.llm.subwords import Vocabulary, id_type, append_eos
from mainwatch.llm.words import WordSpans, split_batches
from mainwatch.session import ship_package
from mainwatch.sources.filesystem import StoragePath

_MANIFEST_SCHEMA = (
    "part int, file string, n_documents long, n_tokens long, n_sequences long"
)
_DOCUMENT_END_TYPE = pa.struct([("doc_id", pa.int64()), ("end", pa.int32())])


@dataclass(frozen=True)
class TokenFileLayout:
    """The EOS token id (also used for padding), the tokens per sequence, and the sequences per Arrow batch."""

    end_id: int
    sequence_length: int = 2048
    batch_sequences: int = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: TokenFileLayout,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append the EOS token, and write the token ids to ``folder`` in ascending ``doc_id`` order.

    Returns the manifest: ``part``, ``file``, ``n_documents``, ``n_tokens``, ``n_sequences``, ``first_token`` and
    ``first_sequence``. Fails if the folder already has a manifest. ``by_word`` encodes each distinct word only once;
    use it with tokenizers that discard whitespace, for which it produces the same token ids.

    A null or empty text produces only the EOS token, and a long text spans as many sequences as needed. Rows with a
    duplicate ``doc_id`` are all written, ordered by text hash, and null ids sort last. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    if min(layout.sequence_length, layout.batch_sequences) < 1 or layout.end_id < 0:
        raise ValueError(f"Not a possible layout: {layout}")
    spark = docs.sparkSession
    ship_package(spark)
    folder = str(StoragePath(spark, folder))
    sorted_df = docs.select(doc_id(), text_or_empty()).orderBy(
        F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    )
    files_df = sorted_df.mapInArrow(
        partial(_write_file, folder, vocabulary, layout, by_word), _MANIFEST_SCHEMA
    )

    def offset_of(col_name: str) -> Column:
        return F.sum(col_name).over(Window.orderBy("part")) - F.col(col_name)

    manifest = files_df.withColumns(
        {
            "first_token": offset_of("n_tokens"),
            "first_sequence": offset_of("n_sequences"),
        }
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian uint32 values ending with the EOS token, regardless of the dtype in the files.
    """
    ship_package(spark)
    manifest = read_manifest(spark, folder).select("file", "first_token")
    repartitioned_df = manifest.repartition(max(manifest.count(), 1))
    read_partition = partial(_read_documents, str(StoragePath(spark, folder)))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for one token file, given its fully qualified path. Does not require a Spark session."""

    def __init__(self, location: str) -> None:
        fs, path = resolve_filesystem(location)
        self._reader = pa.ipc.open_file(fs.open_input_file(path))
        self._batch_sequences = len(self._reader.get_batch(0))

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._batch_sequences + len(
            self._reader.get_batch(last_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. For a mounted file, both are views of its memory map."""
        batch_index, row = divmod(range(len(self))[index], self._batch_sequences)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


class _SequencePacker:
    """Packs a stream of documents into Arrow batches with a fixed sequence count, buffering less than one batch."""

    def __init__(self, layout: TokenFileLayout, dtype: np.dtype) -> None:
        self._layout = layout
        self.documents = 0
        self.tokens = 0
        self._ids = np.empty(0, dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)
        self.schema = self._take(0).schema

    def add(
        self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        self.documents, self.tokens = self.documents + len(doc_ids), self.tokens + len(
            ids
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.append(self._ends, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids.astype(self._ids.dtype))
        while len(self._ids) >= (
            tokens_per_batch := self._layout.sequence_length
            * self._layout.batch_sequences
        ):
            yield self._take(tokens_per_batch)

    def rest(self) -> Iterator[pa.RecordBatch]:
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        seq_len = self._layout.sequence_length
        n_docs = np.searchsorted(self._ends, n_tokens, "right")
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % seq_len),
            constant_values=self._layout.end_id,
        )
        rows, eos_positions = np.divmod(self._ends[:n_docs] - 1, seq_len)
        doc_ends = pa.StructArray.from_arrays(
            [self._doc_ids[:n_docs], (eos_positions + 1).astype(np.int32)],
            type=_DOCUMENT_END_TYPE,
        )
        row_offsets = np.searchsorted(rows, np.arange(len(ids) // seq_len + 1)).astype(
            np.int32
        )
        self._ids, self._doc_ids, self._ends = (
            self._ids[n_tokens:],
            self._doc_ids[n_docs:],
            self._ends[n_docs:] - n_tokens,
        )
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < n_tokens, seq_len
            ),
            "documents": pa.ListArray.from_arrays(row_offsets, doc_ends),
        }
        return pa.record_batch(columns)


def _write_file(
    folder: str,
    vocabulary: Vocabulary,
    layout: TokenFileLayout,
    by_word: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = split_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06}-{uuid.uuid4().hex}.arrow"
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    encoder = vocabulary.encoder()
    packer = _SequencePacker(layout, id_type(max(vocabulary.size - 1, layout.end_id)))
    with fs.open_output_stream(f"{path}/{file_name}") as sink, pa.ipc.new_file(
        sink, packer.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            encoded = (
                encoder.encode_words(WordSpans(batch["text"]))
                if by_word
                else encoder.encode_texts(batch["text"])
            )
            for packed_batch in packer.add(
                batch["doc_id"], *append_eos(*encoded, layout.end_id)
            ):
                writer.write_batch(packed_batch)
        for packed_batch in packer.rest():
            writer.write_batch(packed_batch)
    counts = {"n_documents": [packer.documents], "n_tokens": [packer.tokens]}
    n_sequences = -(-packer.tokens // layout.sequence_length)
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "file": [file_name],
            **counts,
            "n_sequences": [n_sequences],
        }
    )


def _read_documents(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["first_token"]
        pending_ids = np.empty(0, "<u4")
        for sequences in TokenFile(f"{folder}/{entry['file']}").batches():
            doc_ends = sequences["documents"]
            seq_len = sequences["input_ids"].type.list_size
            end_offsets = (
                doc_ends.value_parent_indices().to_numpy() * seq_len
                + doc_ends.values.field("end").to_numpy()
            )
            offsets = np.append(0, len(pending_ids) + end_offsets)
            ids = np.append(
                pending_ids,
                sequences["input_ids"].values.filter(
                    sequences["attention_mask"].values
                ),
            )
            columns = {
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(ids, offsets),
            }
            yield pa.record_batch(
                {"doc_id": doc_ends.values.field("doc_id"), **columns}
            )
            start = start + offsets[-1]
            pending_ids = ids[offsets[-1] :]
