"""Compact binary storage for a tokenized corpus, with random access to token ranges for training.

A folder contains ``shards/*.pfor`` and a Parquet ``manifest`` that defines their order. Shard layout (little-endian):

    header       the magic bytes ``PFORIDS1``, then the document count and token count as uint64
    documents    each document's id and end offset in tokens, as int64
    block index  each block's start offset in the block area, then the end offset of the last block, as int64
    block area   patched frame-of-reference blocks, see `tracemill.llm.pfor`

Each task attempt writes to unique file names, and the manifest lists only files from attempts that Spark committed.
Orphaned files from a lost executor are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from tracemill.llm.arrays import lengths_to_offsets, make_list_array, slice_by_size
from tracemill.llm.pfor import BLOCK_SIZE, pack_blocks, unpack_blocks
from tracemill.llm.subwords import BYTE_BPE_FILE, encode_byte_bpe, read_tokenizer
from tracemill.llm.tasks import Columns, map_partitions, slice_text_batches
from tracemill.operators.ordering import with_block_id, with_running_sums
from tracemill.sources import filesystem
from tracemill.sources.scratch import materialize, save

MAGIC = b"PFORIDS1"

_HEADER = struct.Struct("<8sQQ")
_IDS_PER_BATCH = 2048 * BLOCK_SIZE


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    percentile: float = 90,
    shard_ids: int = 16_000_000,
) -> DataFrame:
    """Tokenize each ``text`` with byte-level BPE, append `end_id`, and write the ids in ascending ``doc_id`` order.

    Each block is packed at the bit width of the given `percentile` of its ids. A shard is closed once it reaches
    `shard_ids` tokens. Returns the manifest, which must not already exist: one row per ``shard`` with its ``start``
    offset in the global token stream, ``n_tokens`` and ``n_documents``.

    A null or empty text produces only `end_id`. Rows with duplicate ids are all written, ordered by text, and rows with
    a null id are dropped. Other columns are ignored. Empty input produces an empty manifest.
    """
    definition = read_tokenizer(tokenizer_path, BYTE_BPE_FILE)
    shards_uri = _resolve_shard_folder_uri(docs.sparkSession, folder)
    filesystem.make_folders(docs.sparkSession, folder, ["shards"])

    def write_shards(batches: Iterator[Columns]) -> Iterator[list]:
        writer = ShardWriter(percentile)
        for texts, doc_ids in slice_text_batches(batches):
            ids, offsets = encode_byte_bpe(definition, texts)
            writer.add(
                doc_ids.to_numpy(),
                np.insert(ids.astype("<u4"), offsets[1:], end_id),
                np.diff(offsets) + 1,
            )
            if writer.n_tokens >= shard_ids:
                yield writer.save(shards_uri)
                writer = ShardWriter(percentile)
        if writer.n_tokens:
            yield writer.save(shards_uri)

    texts = docs.select("text", col("doc_id").cast("long")).filter("doc_id IS NOT NULL")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = map_partitions(
        sorted_texts, write_shards, "shard string, n_documents long, n_tokens long"
    )
    shards = with_block_id(shards, spark_partition_id()).withColumn(
        "serial", monotonically_increasing_id()
    )
    running_totals = with_running_sums(
        materialize(shards, "shards"), [], "serial", "n_tokens"
    )
    manifest = running_totals.selectExpr(
        "shard", "cum_n_tokens - n_tokens AS start", "n_tokens", "n_documents"
    )
    return save(manifest, f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode all shards into one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids_crc32`` is the checksum of the ids as little-endian uint32. If `with_ids` is false, tasks return the checksum
    but omit ``ids``.
    """
    shards_uri = _resolve_shard_folder_uri(spark, folder)

    def read_shards(batches: Iterator[Columns]) -> Iterator[list]:
        for names, starts in batches:
            for name, start in zip(names.to_pylist(), starts.to_pylist()):
                with open_shard(f"{shards_uri}/{name}") as file:
                    yield from _decode_shard(ShardReader(file), start, with_ids)

    manifest = spark.read.parquet(f"{folder}/manifest").select("shard", "start")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<long>" if with_ids else ""
    )
    return map_partitions(
        manifest.repartitionByRange(max(manifest.count(), 1), "start"),
        read_shards,
        schema,
    )


def open_shard(uri: str) -> pa.NativeFile:
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    return fs.open_input_file(path)


class ShardWriter:
    """Buffers the documents of one shard, packing their token ids incrementally."""

    def __init__(self, percentile: float):
        self.percentile = percentile
        self.n_tokens = 0
        self._doc_ids = []
        self._lengths = []
        self._blocks = []
        self._block_sizes = []
        self._loose = np.zeros(0, "<u4")

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._loose, ids])
        full_block_ids, self._loose = np.split(
            ids, [len(ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        self._pack(full_block_ids)

    def save(self, folder_uri: str) -> list[list]:
        """Write the shard to a uniquely named file and return its manifest row."""
        self._pack(self._loose)
        documents = np.column_stack(
            [np.concatenate(self._doc_ids), np.concatenate(self._lengths).cumsum()]
        )
        block_index = lengths_to_offsets(np.concatenate(self._block_sizes))
        name = f"{uuid.uuid4().hex}.pfor"
        fs, path = pyarrow.fs.FileSystem.from_uri(f"{folder_uri}/{name}")
        with fs.open_output_stream(path) as file:
            file.write(_HEADER.pack(MAGIC, len(documents), self.n_tokens))
            for section in (
                documents.astype("<i8"),
                block_index.astype("<i8"),
                *self._blocks,
            ):
                file.write(section.tobytes())
        return [[name], [len(documents)], [self.n_tokens]]

    def _pack(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), _IDS_PER_BATCH):
            data, offsets = pack_blocks(
                ids[start : start + _IDS_PER_BATCH], self.percentile
            )
            self._blocks.append(data)
            self._block_sizes.append(np.diff(offsets))


class ShardReader:
    """Reads an open shard. Document ``doc_ids[i]`` spans token offsets ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        magic, n_documents, self.n_tokens = _HEADER.unpack(file.read(_HEADER.size))
        if magic != MAGIC:
            raise ValueError("This is not a shard of token ids.")
        self.doc_ids, end_offsets = (
            np.frombuffer(file.read(16 * n_documents), "<i8").reshape(-1, 2).T
        )
        self.bounds = np.append(0, end_offsets)
        self._index = np.frombuffer(
            file.read(8 * (-(-self.n_tokens // BLOCK_SIZE) + 1)), "<i8"
        )
        self._file, self._block_area = file, file.tell()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that overlap the range."""
        offsets = self._index[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        data = self._file.read_at(
            offsets[-1] - offsets[0], self._block_area + offsets[0]
        )
        return unpack_blocks(np.frombuffer(data, np.uint8), offsets[:-1] - offsets[0])[
            start % BLOCK_SIZE :
        ][: stop - start]


def _decode_shard(
    shard: ShardReader, shard_start: int, with_ids: bool
) -> Iterable[list]:
    lengths = np.diff(shard.bounds)
    for rows in slice_by_size(lengths, _IDS_PER_BATCH):
        ids, offsets = shard.ids(
            shard.bounds[rows.start], shard.bounds[rows.stop]
        ), lengths_to_offsets(lengths[rows])
        checksums = [
            zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ]
        columns = [
            shard.doc_ids[rows],
            shard_start + shard.bounds[rows],
            lengths[rows],
            checksums,
        ]
        yield (
            [*columns, make_list_array(ids.astype(np.int64), offsets)]
            if with_ids
            else columns
        )


def _resolve_shard_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return an Arrow-compatible URI for the shards directory under the Spark path `folder`."""
    scheme, _, rest = filesystem.qualify_path(spark, f"{folder}/shards").partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{'' if rest.startswith('//') else '//'}{quote(rest, '/:@')}"
