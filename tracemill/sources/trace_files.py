"""Readers for trace files: UTF-8 text with one packet per line, named by trace id.

Lines are read as plain text and split on tabs. A CSV reader would turn empty fields into nulls, interpret
quotes and silently pad or truncate ragged lines.
"""

from codecs import BOM_UTF8
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    replace,
    split,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from tracemill.schema import PACKET_FIELDS
from tracemill.sources import filesystem
from tracemill.sources.scratch import new_scratch_path
from tracemill.sources.tables import read_table, create_string_df

# The schema of Spark's binaryFile source. Unless ``content`` is selected, it only lists the files.
FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"

# The file suffixes Spark uses to select a compression codec, mapped to each format's magic bytes.
_COMPRESSION_MAGIC_BYTES = {
    (".gz", ".gzip"): (b"\x1f\x8b",),
    (".bz2",): (b"BZh",),
    (".zst", ".zstd"): (b"\x28\xb5\x2f\xfd",),
    (".deflate",): (b"x\x01", b"x^", b"x\x9c", b"x\xda"),
    (".lz4", ".snappy"): (b"\x00",),
}


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """List ``file_path``, ``size_bytes`` and ``modified_at`` for the files in `folders` without opening them."""
    files = spark.read.format("binaryFile").load(list(folders))
    return files.selectExpr(
        "path AS file_path",
        "length AS size_bytes",
        "convert_timezone('UTC', modificationTime) AS modified_at",
    )


def list_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``trace_id`` of each file in `folder`, including empty and hidden files."""
    return create_string_df(spark, trace_id=filesystem.list_file_info(spark, folder))


def is_hidden(name: str) -> bool:
    """Return whether Spark's file sources skip a file with this name."""
    return name.startswith(("_", ".")) or is_copy_in_progress(name)


def is_copy_in_progress(name: str) -> bool:
    return name.endswith("._COPYING_")


def read_lines(
    spark: SparkSession, folder: str, trace_ids: Sequence[str] | None = None
) -> DataFrame:
    """Read each line as ``trace_id`` and ``line_text``. If `trace_ids` is given, only those files are opened.

    Spark skips some file names, tries to decompress plain text with a compression suffix and strips a leading BOM.
    The few affected files are read from staged copies with safe names, adding an extra BOM for Spark to strip
    if the original has one.
    """
    names = list(
        filesystem.list_file_info(spark, folder) if trace_ids is None else trace_ids
    )
    headers = dict(zip(names, filesystem.read_first_bytes(spark, folder, names, 4)))
    to_stage = [name for name in names if _would_be_misread(name, headers[name])]
    lines = _to_trace_lines(spark.read.text(folder)).filter(
        col("trace_id").isin(list(headers.keys() - to_stage))
    )
    if not to_stage:
        return lines
    staging_dir = new_scratch_path(spark, "aliases")
    for index, name in enumerate(to_stage):
        bom = BOM_UTF8 if headers[name].startswith(BOM_UTF8) else b""
        filesystem.copy(
            spark,
            f"{folder}/{name}",
            f"{staging_dir}/{index}{_detect_suffix(name, headers[name])}",
            bom,
        )
    name = lit(to_stage)[substring_index("trace_id", ".", 1).cast("int")]
    return lines.union(
        _to_trace_lines(spark.read.text(staging_dir)).withColumn("trace_id", name)
    )


def stream_traces(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the ``trace_id`` of each new file without opening it. Empty and hidden files are skipped."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .load(folder, "binaryFile", FILE_COLUMNS)
        .select(_trace_id_from_file_name())
    )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader for new files of any age. By default Spark ignores files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files delivered as the ``trace_lines`` table, returning the same columns as `read_lines`."""
    return read_table(spark, data_dir, "trace_lines").selectExpr(
        "file_name AS trace_id", "line_text"
    )


def field_count() -> Column:
    """Count the fields in ``line_text`` without splitting it."""
    without_tabs = replace("line_text", lit("\t"))
    return octet_length("line_text") - octet_length(without_tabs) + 1


def is_valid_line() -> Column:
    return field_count() == len(PACKET_FIELDS)


def parse_packets(lines: DataFrame) -> DataFrame:
    """Parse valid lines into packet rows, keeping every field as a raw string."""
    split_lines = lines.filter(is_valid_line()).select(
        "trace_id", split("line_text", "\t").alias("fields")
    )
    return split_lines.selectExpr(
        "trace_id",
        *(f"get(fields, {i}) {name}" for i, name in enumerate(PACKET_FIELDS)),
    )


def filter_ragged_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with too few or too many fields, with the field count as ``n_fields``."""
    return lines.filter(~is_valid_line()).select(
        "trace_id", "line_text", field_count().alias("n_fields")
    )


def _detect_suffix(name: str, header: bytes) -> str:
    """Return the suffix of the codec implied by `name` if `header` matches its magic bytes, otherwise ``.txt``."""
    candidates = (
        item
        for item in _COMPRESSION_MAGIC_BYTES.items()
        if name.lower().endswith(item[0])
    )
    return next(
        (
            suffixes[0]
            for suffixes, magic_bytes in candidates
            if header.startswith(magic_bytes)
        ),
        ".txt",
    )


def _would_be_misread(name: str, header: bytes) -> bool:
    wrong_suffix = (
        any(map(name.lower().endswith, _COMPRESSION_MAGIC_BYTES))
        and _detect_suffix(name, header) == ".txt"
    )
    return wrong_suffix or is_hidden(name) or ":" in name or header.startswith(BOM_UTF8)


def _trace_id_from_file_name() -> Column:
    # Spark percent-encodes the file name but leaves '+' as a literal, so escape it before decoding.
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "trace_id"
    )


def _to_trace_lines(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(_trace_id_from_file_name(), col("value").alias("line_text"))
