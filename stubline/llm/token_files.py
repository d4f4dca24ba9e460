"""Binary shard storage for token ids, with Elias-Fano encoded document offsets.

A dataset is a folder. ``shards/`` holds the shard files, and the Parquet table ``manifest/`` lists
each ``file`` with its ``n_docs``, ``n_tokens`` and global token offset ``start``. A shard file has
the following little-endian layout:

* a 32-byte header: ``STUBTOK1``; the bytes per token id (2 or 4), the token count, the document
  count and the shard's index within its task, as uint32; the first doc_id as int64;
* the token ids of all documents, stored contiguously so they can be memory-mapped;
* each document's start offset plus the final end offset, encoded with :mod:`.elias_fano`;
* each non-null doc_id relative to the first, encoded the same way;
* a line feed.

Spark commits the files, so failed or retried tasks leave no partial output. Tasks read them
directly, so the folder must be on a file system PyArrow also supports: mounted, HDFS, S3 or GCS.
"""

import re
import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    regexp_extract,
    substring_index,
    xxhash64,
)

from stubline.llm.batches import (
    SLICE_BYTES,
    bounded_ranges,
    build_list_array,
    lengths_to_offsets,
    slice_batches,
)
from stubline.llm.corpus import sanitized_text
from stubline.llm.elias_fano import EliasFano, encode
from stubline.llm.tokenizing import Encoder
from stubline.operators.running import with_prefix_sums
from stubline.sources.folders import Folder
from stubline.sources.scratch import materialize

END_ID = 2

_MAGIC = b"STUBTOK1"
_HEADER = "<8sIIIIq"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SHARDS_PER_TASK = 8
_MAX_IDS_PER_BATCH = 1 << 20


class Shard:
    """Zero-copy reader for the documents in a shard file, backed by bytes or a memory map."""

    def __init__(self, data: bytes | memoryview):
        magic, id_bytes, n_tokens, self._count, _, self._first = struct.unpack_from(
            _HEADER, data
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        self.ids = np.frombuffer(data, f"<u{id_bytes}", n_tokens, _HEADER_BYTES)
        index = memoryview(data)[_HEADER_BYTES + self.ids.nbytes :]
        self.offsets = EliasFano(index)
        self._doc_ids = EliasFano(index[self.offsets.nbytes :])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self.ids[self.offsets[index] : self.offsets[index + 1]]

    def doc_ids(self) -> pa.Array:
        """Return the id of each document, with nulls last."""
        non_null_ids = pa.array(self._doc_ids.values().view(np.int64) + self._first)
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(self._count - len(non_null_ids), pa.int64())]
        )


def _serialize_shard(chunks: list[tuple], shard_index: int) -> pa.RecordBatch:
    doc_ids, lengths, ids = (np.concatenate(column) for column in zip(*chunks))
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    header = struct.pack(
        _HEADER, _MAGIC, ids.itemsize, len(ids), len(lengths), shard_index, first_doc_id
    )
    index = encode(lengths_to_offsets(lengths)) + encode(
        (doc_ids - first_doc_id).view(np.uint64)
    )
    return pa.record_batch({"content": [b"".join((header, ids.data, index))]})


def _resolve_shards_uri(folder: Folder) -> str:
    file_system, location = (folder / "shards").locate()
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(location).toUri().toASCIIString()
    )


def _read(shards_uri: str, file_name: str, size: int | None = None) -> bytes:
    file_system, path = FileSystem.from_uri(shards_uri)
    with file_system.open_input_file(f"{path}/{file_name}") as stream:
        return stream.read(size)


def _read_manifest(folder: Folder) -> DataFrame:
    uri = _resolve_shards_uri(folder)

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            n_tokens, n_docs, shard_index = struct.unpack(
                _HEADER, _read(uri, file_name, _HEADER_BYTES)
            )[2:5]
            entry = {
                "file": file_name,
                "n_tokens": n_tokens,
                "n_docs": n_docs,
                "place": shard_index,
            }
            yield pa.RecordBatch.from_pylist([entry])

    headers = materialize(
        folder.spark.read.format("binaryFile")
        .load((folder / "shards").path)
        .filter(col("length") > 0)
        .select(substring_index("path", "/", -1).alias("file"))
        .mapInArrow(
            read_headers, "file string, n_tokens bigint, n_docs bigint, place bigint"
        )
    )
    partition_id = regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    with_offsets = with_prefix_sums(
        headers, lit(0), partition_id, ["place"], start=col("n_tokens")
    )
    return with_offsets.select("file", "start", "n_tokens", "n_docs")


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    *,
    end_id: int = END_ID,
    shard_ids: int = 1 << 22,
) -> None:
    """Tokenize ``text`` and write the token ids to a new ``folder`` in ascending ``doc_id`` order.

    ``vocabulary`` is the JSON content of a ``tokenizers`` file. ``end_id`` is appended to every
    document, so null or empty text yields only that token. A shard is flushed once it reaches
    ``shard_ids`` tokens, and documents never span shards. Rows are not deduplicated; ties on
    ``doc_id`` are broken by a hash of the text, and null ids sort last.
    """
    spark = docs.sparkSession
    # Workers reuse broadcast values across tasks, which keeps the encoder and its cache warm.
    worker_state = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = Encoder(worker_state.value["vocabulary"])
        encoder, chunks, shard_index = worker_state.value["encoder"], [], 0
        for batch in slice_batches(batches, min(SLICE_BYTES, shard_ids)):
            ids, offsets = encoder.encode(batch["text"].to_pylist())
            ids = np.insert(ids, offsets[1:], end_id)
            ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
            chunks.append(
                (batch["doc_id"].drop_null().to_numpy(), np.diff(offsets) + 1, ids)
            )
            if sum(len(chunk_ids) for *_, chunk_ids in chunks) >= shard_ids:
                yield _serialize_shard(chunks, shard_index)
                chunks, shard_index = [], shard_index + 1
        if chunks:
            yield _serialize_shard(chunks, shard_index)

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    shards = (
        docs.select(
            col("doc_id").cast("long"), sanitized_text().cast("binary").alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, "content binary")
    )
    # Use the text sink because it writes each value's bytes unchanged, followed by a line feed.
    target = Folder(spark, folder)
    writer = shards.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text((target / "shards").path, compression="none", lineSep="\n")
    (target / "manifest").write(_read_manifest(target))


def read_tokens(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Read the output of :func:`write_tokens` as ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` is the document's global token offset. ``ids_crc32`` is the CRC-32 of its token ids as
    little-endian uint32, so a dataset can be verified even when ``with_ids`` is false.
    """

    def shard_to_batches(start: int, shard: Shard) -> Iterator[pa.RecordBatch]:
        doc_ids = shard.doc_ids()
        offsets = shard.offsets.values().astype(np.int64)
        for doc_slice in bounded_ranges(np.diff(offsets), _MAX_IDS_PER_BATCH):
            ids = shard.ids[offsets[doc_slice.start] : offsets[doc_slice.stop]].astype(
                "<u4"
            )
            batch_offsets = (
                offsets[doc_slice.start : doc_slice.stop + 1] - offsets[doc_slice.start]
            )
            columns = {
                "doc_id": doc_ids[doc_slice],
                "start": start + offsets[doc_slice],
                "n_tokens": np.diff(batch_offsets),
                "ids_crc32": [
                    crc32(doc_tokens)
                    for doc_tokens in np.split(ids, batch_offsets[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = build_list_array(ids.view("<i4"), batch_offsets)
            yield pa.record_batch(columns)

    source = Folder(spark, folder)
    uri = _resolve_shards_uri(source)
    manifest = spark.read.parquet((source / "manifest").path)

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            yield from shard_to_batches(
                entry["start"], Shard(_read(uri, entry["file"]))
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    repartitioned = manifest.repartition(
        1 + manifest.count() // _SHARDS_PER_TASK, "file"
    )
    return repartitioned.mapInArrow(
        decode_shards, schema + (", ids array<int>" if with_ids else "")
    )
