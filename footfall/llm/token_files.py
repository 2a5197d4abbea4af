"""Store token ids in the Zstandard seekable format for random access to individual documents.

A file contains one independent frame per document, in ascending ``doc_id`` order. These are
followed by a skippable frame with the token id width and the document ids, then the standard seek
table with each frame's compressed size, decompressed size and checksum. Running ``zstd -d`` on a
file yields the raw little-endian token ids.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import arrays, storage, tasks, tokenizer
from footfall.operators import running
from footfall.sources import files

# Magic numbers of the Zstandard seekable format. The index frame uses an unassigned skippable one.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

_MANIFEST_SCHEMA = "number bigint, name string, first_id bigint, last_id bigint, n_docs bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_FILE_BITS = 12


def write(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    docs_per_file: int = 200_000,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and write the result to a new shared folder.

    Returns the manifest: each file's ``number``, ``name``, ``doc_id`` range, ``n_docs``,
    ``n_tokens`` and ``start``, the total number of tokens in all preceding files.

    Null text is treated as empty and encodes to just ``end_id``. Null ids sort first. Rows that
    share an id are all written, ordered by a hash of their text. Other columns are ignored, and
    empty input produces no token files.
    """
    spark = docs.sparkSession
    definition = tokenizer.broadcast_tokenizer(spark, tokenizer_path)
    folder = storage.prepare_output_folder(spark, folder)
    # Salt with the source partition id to spread out identical rows. It is stable across retries.
    rows = tasks.select_id_and_text(docs).withColumn("origin", F.spark_partition_id())
    sort_keys = ("doc_id", F.xxhash64("text"), "origin")
    sorted_rows = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    manifest = tasks.checkpoint(
        tasks.map_batches(
            sorted_rows,
            _write_files,
            _MANIFEST_SCHEMA,
            folder,
            definition,
            end_id,
            docs_per_file,
        )
    )
    aggregates = {"start": running.total("n_tokens")}
    return storage.publish(
        running.with_running_aggregates(manifest, [], "number", aggregates), folder
    )


def read(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids``, skipping unrelated files and frames.

    Returns ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and
    ``ids`` as little-endian unsigned 32-bit integers. Unknown ids are ignored. A corrupt frame
    raises an error.
    """
    manifest = storage.read_manifest(spark, folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )
    folder = files.qualify_path(spark, folder)
    return tasks.map_batches(
        storage.repartition_file_listing(manifest),
        _read_files,
        _DOCUMENT_SCHEMA,
        folder,
        requested_ids,
    )


def _compute_checksum(data: bytes | np.ndarray) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _encode_documents(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in arrays.split_by_text_size(batches, tokenizer.BATCH_BYTES):
        encoder = tokenizer.load(definition.value)
        ids, offsets = encoder.encode_with_end(batch["text"], end_id)
        ids = ids.astype("<u2") if max(encoder.size - 1, end_id) < 1 << 16 else ids
        yield from zip(batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    end_id: int,
    docs_per_file: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    documents = _encode_documents(batches, definition, end_id)
    for file_index, first_doc in enumerate(documents):
        # A partition's last available index gets all remaining documents to keep numbers ordered.
        max_extra_docs = docs_per_file - 1 if file_index + 1 < 1 << _FILE_BITS else None
        name = storage.make_attempt_filename(
            partition_id, f"-{file_index:04d}.tokens.zst"
        )
        file_docs = itertools.chain(
            [first_doc], itertools.islice(documents, max_extra_docs)
        )
        stats = _write_file(f"{folder}/{name}", file_docs)
        yield pa.record_batch(
            {
                "number": [(partition_id << _FILE_BITS) + file_index],
                "name": [name],
                **{
                    column: pa.array([value], pa.int64())
                    for column, value in stats.items()
                },
            }
        )


def _write_file(path: str, documents: Iterable[tuple[int | None, np.ndarray]]) -> dict:
    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    index, seek_entries, n_tokens = [], [], 0
    with storage.create(path) as file:
        for doc_id, ids in documents:
            frame = compress(ids)
            file.write(frame)
            index.append((doc_id or 0, doc_id is None))
            seek_entries.append((len(frame), ids.nbytes, _compute_checksum(ids)))
            n_tokens, width = n_tokens + len(ids), ids.itemsize
        frame = _build_skippable_frame(
            _INDEX_MAGIC, bytes([width]) + np.array(index, _INDEX_ENTRY).tobytes()
        )
        seek_entries.append((len(frame), 0, _compute_checksum(b"")))
        footer = _FOOTER.pack(len(seek_entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        file.write(frame)
        file.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(seek_entries, _SEEK_ENTRY).tobytes() + footer,
            )
        )
    non_null_ids = [doc_id for doc_id, is_null in index if not is_null] or [None]
    return {
        "first_id": non_null_ids[0],
        "last_id": non_null_ids[-1],
        "n_docs": len(index),
        "n_tokens": n_tokens,
    }


class TokenFile:
    """Token file reader. Loads the seek table and index up front, and documents on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        footer_offset = file.size() - _FOOTER.size
        n_frames, descriptor, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if (descriptor, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end with a seek table")
        table_size = n_frames * _SEEK_ENTRY.itemsize
        self._entries = np.frombuffer(
            file.read_at(table_size, footer_offset - table_size), _SEEK_ENTRY
        )
        self._positions = arrays.lengths_to_offsets(self._entries["stored"])
        index = self._stored(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        self._type = np.dtype(f"<u{index[0]}")
        index = np.frombuffer(index, _INDEX_ENTRY, offset=1)
        self.doc_ids = pa.array(index["doc_id"].copy(), mask=index["is_null"].copy())
        self.token_offsets = arrays.lengths_to_offsets(
            self._entries["plain"][:-1] // self._type.itemsize
        )

    def _stored(self, frame: int) -> bytes:
        start, end = self._positions[frame : frame + 2]
        return self._file.read_at(end - start, start)

    def ids(self, frame: int) -> np.ndarray:
        """Return the token ids in the given frame, verified against the seek table checksum."""
        try:
            decompressed = self._decompress(self._stored(frame))
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {frame} is damaged") from error
        if _compute_checksum(decompressed) != self._entries["checksum"][frame]:
            raise ValueError(f"Frame {frame} is damaged")
        return np.frombuffer(decompressed, self._type)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    for entry in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is not None and not _may_contain_ids(entry, wanted):
            continue
        with storage.open_file(f"{folder}/{entry['name']}") as file:
            reader = TokenFile(file)
            frames = np.arange(len(reader.doc_ids))
            if wanted is not None:
                is_requested = np.isin(reader.doc_ids.fill_null(0).to_numpy(), wanted)
                frames = frames[
                    is_requested & reader.doc_ids.is_valid().to_numpy(False)
                ]
            lengths = np.diff(reader.token_offsets)[frames]
            for start, stop in arrays.iter_slices(
                arrays.lengths_to_offsets(lengths), 1 << 20
            ):
                batch_frames = frames[start:stop]
                ids = np.concatenate(
                    [reader.ids(frame) for frame in batch_frames], dtype="<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids.take(batch_frames),
                        "start": entry["start"] + reader.token_offsets[batch_frames],
                        "n_tokens": lengths[start:stop],
                        "ids": arrays.to_binary_array(
                            ids, arrays.lengths_to_offsets(lengths[start:stop])
                        ),
                    }
                )


def _may_contain_ids(entry: dict, wanted: np.ndarray) -> bool:
    first_id = entry["first_id"]
    last_id = entry["last_id"]
    return first_id is not None and wanted.searchsorted(first_id) < wanted.searchsorted(
        last_id, "right"
    )
