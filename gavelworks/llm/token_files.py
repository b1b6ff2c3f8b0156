"""Read and write token ids as Arrow stream files that can be memory-mapped for training.

Documents are concatenated and packed into fixed-length sequences. A file holds one sequence per
row: `input_ids` and `attention_mask` as fixed-size lists, plus the `doc_ids` and `doc_ends` of the
documents that end in that sequence. Only a file's last sequence is padded, and padding is masked.

The output directory holds the files and a Parquet `manifest` that lists them in order. Each task
attempt writes to a unique file name, so files orphaned by executor loss are never listed or read.
"""

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from gavelworks.llm.arrays import iter_blocks, sizes_to_offsets, repeat_indices
from gavelworks.llm.encoding import Encoder
from gavelworks.llm.staging import broadcast, estimate_num_partitions, materialize
from gavelworks.session import task_count
from gavelworks.sources.folders import Folder

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "file_no int, file string, n_documents long, n_tokens long, n_sequences long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_TEXT_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings: sequence length, end-of-document token id and padding token id.

    `text_bytes_per_file` is an approximate limit on the input text per file, which also bounds how
    much must be re-encoded after executor loss.
    """

    end_id: int
    sequence_length: int = 2048
    pad_id: int = 0
    text_bytes_per_file: int = 1 << 30


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: Encoder,
    layout: TokenFileLayout,
    order_by: Column | str = "doc_id",
) -> DataFrame:
    """Tokenize all texts into a new directory and return the manifest.

    Rows are range-partitioned and sorted by `order_by` ascending, with one file per partition.
    Nulls sort first and ties are broken by text hash. A null or empty text is encoded as just the
    end token, and a long text spans multiple sequences within one file. Every row is written,
    including duplicates. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    n_files = estimate_num_partitions(
        documents, octet_length("text"), layout.text_bytes_per_file
    )
    ordered = (
        documents.select(col("doc_id").cast("long"), "text", order_by, xxhash64("text"))
        .toDF("doc_id", "text", "place", "tie")
        .repartitionByRange(n_files, "place", "tie")
        .sortWithinPartitions("place", "tie", "doc_id")
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_file, folder.uri, broadcast(spark, encoder), layout
    )
    preceding_files = Window.orderBy("file_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = coalesce(F.sum("n_tokens").over(preceding_files), lit(0))
    manifest = ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
        "start", start
    )
    return materialize(manifest, (folder / _MANIFEST).path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read a directory of token files on the executors, returning one row per document.

    Each row has `doc_id`, the global token offset `start`, `n_tokens`, the CRC-32 of the token ids
    as little-endian 32-bit integers and, if `with_ids` is true, the `ids` themselves.
    """
    folder = Folder(spark, path)
    manifest = spark.read.parquet((folder / _MANIFEST).path).select("file", "start")
    schema = _DOCUMENT_SCHEMA + (", ids array<int>" if with_ids else "")
    read_partition = partial(_read_files, folder.uri, with_ids)
    return manifest.repartition(task_count(spark)).mapInArrow(read_partition, schema)


class MappedSequences:
    """Zero-copy random access to the sequences in a locally mounted directory."""

    def __init__(self, folder: str):
        manifest = pq.read_table(f"{folder}/{_MANIFEST}").sort_by("file_no")
        self._paths = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._offsets = sizes_to_offsets(manifest["n_sequences"].to_numpy())
        self._mapped: dict[int, pa.Table] = {}

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        index = range(len(self))[index]
        file_idx = int(np.searchsorted(self._offsets, index, side="right")) - 1
        if file_idx not in self._mapped:
            self._mapped[file_idx] = pa.ipc.open_stream(
                pa.memory_map(self._paths[file_idx])
            ).read_all()
        table = self._mapped[file_idx]
        row = index - self._offsets[file_idx]
        return (
            table["input_ids"][row].values.to_numpy(),
            table["attention_mask"][row].values,
        )


class _SequencePacker:
    """Buffers token ids and document boundaries, and packs them into fixed-length sequences."""

    def __init__(self, layout: TokenFileLayout, vocabulary_size: int):
        max_id = max(vocabulary_size - 1, layout.end_id, layout.pad_id)
        self._layout = layout
        self._ids = np.empty(0, np.uint16 if max_id < 2**16 else np.uint32)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_ends = np.empty(0, np.int64)
        self.totals = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        terminated = np.insert(ids, np.cumsum(counts), self._layout.end_id).astype(
            self._ids.dtype
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_ends = np.append(
            self._doc_ends, len(self._ids) + np.cumsum(counts + 1)
        )
        self._ids = np.append(self._ids, terminated)
        self.totals["n_documents"] += len(doc_ids)
        self.totals["n_tokens"] += len(terminated)

    def take(self, pad: bool = False) -> pa.RecordBatch:
        length = self._layout.sequence_length
        n_sequences = (len(self._ids) + (length - 1 if pad else 0)) // length
        size = n_sequences * length
        unpadded = self._ids[:size]
        ids = np.pad(
            unpadded, (0, size - len(unpadded)), constant_values=self._layout.pad_id
        )
        doc_offsets = np.searchsorted(
            self._doc_ends, np.arange(0, size + 1, length), side="right"
        )
        list_offsets = pa.array(doc_offsets, pa.int32())
        relative_ends = ((self._doc_ends - 1) % length + 1).astype(np.int32)
        batch = pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    pa.array(np.arange(size) < len(unpadded)), length
                ),
                "doc_ids": pa.ListArray.from_arrays(list_offsets, self._doc_ids),
                "doc_ends": pa.ListArray.from_arrays(
                    list_offsets, pa.array(relative_ends)
                ),
            }
        )
        self._ids, self._doc_ids = self._ids[size:], self._doc_ids[doc_offsets[-1] :]
        self._doc_ends = self._doc_ends[doc_offsets[-1] :] - size
        self.totals["n_sequences"] += n_sequences
        return batch


def _write_file(
    uri: str,
    shared: Broadcast,
    layout: TokenFileLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = shared.value
    file_no = TaskContext.get().partitionId()
    name = f"tokens-{file_no:06d}-{uuid.uuid4().hex}.arrows"
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    packer = _SequencePacker(layout, encoder.vocabulary_size)
    with (
        fs.open_output_stream(f"{folder}/{name}") as sink,
        pa.ipc.new_stream(sink, packer.take().schema) as stream,
    ):
        for block in iter_blocks(chain([first_batch], batches), _TEXT_BYTES_PER_BATCH):
            packer.add(block["doc_id"], *encoder.encode(block["text"]))
            stream.write_batch(packer.take())
        stream.write_batch(packer.take(pad=True))
    totals = {metric: [value] for metric, value in packer.totals.items()}
    yield pa.record_batch(
        {"file_no": pa.array([file_no], pa.int32()), "file": [name], **totals}
    )


def _read_files(
    uri: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_stream(f"{folder}/{entry['file']}") as source:
            for documents in _unpack_documents(
                pa.ipc.open_stream(source), entry["start"]
            ):
                yield documents if with_ids else documents.drop_columns("ids")


def _unpack_documents(
    stream: pa.RecordBatchReader, start: int
) -> Iterator[pa.RecordBatch]:
    length = stream.schema.field("input_ids").type.list_size
    pending_ids = np.empty(0, "<i4")
    for batch in stream:
        mask = batch["attention_mask"].flatten()
        ids = np.append(pending_ids, batch["input_ids"].flatten().filter(mask)).astype(
            "<i4"
        )
        sequence_idx = repeat_indices(batch["doc_ends"].value_lengths().to_numpy())
        ends = (
            len(pending_ids)
            + sequence_idx * length
            + batch["doc_ends"].flatten().to_numpy()
        )
        offsets = np.append(0, ends)
        *documents, pending_ids = np.split(ids, ends)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": pa.array(map(zlib.crc32, documents), pa.int64()),
                "ids": pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(ids)
                ),
            }
        )
        start += offsets[-1]
