"""Test helpers for building synthetic packets and trace files and for injecting failures."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tracemill.schema import FLAG_BITS, PACKET_FIELDS, PACKET_SCHEMA, SINGLE_FLAGS
from tracemill.sources.ledger import Ledger

TRACE_ID = "202301091300"
START_EPOCH_SEC = 1_673_269_200

SYN, ACK = FLAG_BITS["syn"], FLAG_BITS["ack"]

LABEL_SCHEMA = """label_id long, trace_id string, src_ip string, src_port int, dst_ip string, dst_port int,
    start_sec long, end_sec long, attack string"""

# Synthetic corrupt file: starts with the gzip magic bytes but is truncated.
TRUNCATED_GZIP = b"\x1f\x8b\x08 cut short"

Packet = dict[str, str | None]


def packet(trace_id: str = TRACE_ID, **cells: object) -> Packet:
    """Build a packet row from the given field values. Other fields default to empty strings."""
    string_values = {
        name: None if value is None else str(value) for name, value in cells.items()
    }
    return {"trace_id": trace_id, **dict.fromkeys(PACKET_FIELDS, ""), **string_values}


def host(number: int) -> str:
    """Convert an integer to a dotted-decimal IPv4 address."""
    return ".".join(map(str, number.to_bytes(4, "big")))


def make_ip_packet(
    second: float,
    source: int,
    destination: int,
    protocol: int = 1,
    size: int = 60,
    **cells: object,
) -> Packet:
    """Build an IPv4 packet timestamped `second` seconds after `START_EPOCH_SEC`."""
    header = {"ip_proto": protocol, "ip_len": size - 14, "ip_ttl": 60, "ip_version": 4}
    endpoints = {"ip_src": host(source), "ip_dst": host(destination)}
    return packet(
        **{
            "time_epoch": f"{START_EPOCH_SEC + second:.6f}",
            "frame_len": size,
            **header,
            **endpoints,
            **cells,
        }
    )


def make_udp_packet(
    second: float,
    source: int,
    destination: int,
    ports: tuple[int, int],
    **cells: object,
) -> Packet:
    return make_ip_packet(
        second,
        source,
        destination,
        17,
        udp_srcport=ports[0],
        udp_dstport=ports[1],
        **cells,
    )


def make_tcp_packet(
    second: float,
    source: int,
    destination: int,
    ports: tuple[int, int] = (4000, 80),
    flags: int = ACK,
    **cells: object,
) -> Packet:
    flag_fields = {
        f"tcp_flags_{flag}": int(flags & FLAG_BITS[flag] > 0) for flag in SINGLE_FLAGS
    }
    header = {
        "tcp_srcport": ports[0],
        "tcp_dstport": ports[1],
        "tcp_flags": f"0x{flags:04x}",
        "tcp_len": 0,
        **flag_fields,
    }
    return make_ip_packet(second, source, destination, 6, **{**header, **cells})


def make_packet_table(packets: Iterable[Packet]) -> pa.Table:
    return pa.Table.from_pylist(
        list(packets), pa.schema(dict.fromkeys(PACKET_SCHEMA.names, pa.string()))
    )


def make_packet_df(spark: SparkSession, packets: Iterable[Packet]) -> DataFrame:
    return spark.createDataFrame(make_packet_table(packets))


def to_tsv_line(row: Packet) -> str:
    return "\t".join(row[field] or "" for field in PACKET_FIELDS)


def write_text_files(directory: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files from a mapping of file name to lines, and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def list_parquet_files(directory: str) -> set[Path]:
    """List Parquet part files recursively. Spark uses new file names on every write, so a rewrite changes this set."""
    return set(Path(directory).rglob("part-*.parquet"))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class Stopped(Exception):
    """Raised to simulate a process crash."""


class FailingLedger(Ledger):
    """Ledger that records `batches` batches, then simulates a crash between the data write and the ledger write."""

    def __init__(self, ledger: Ledger, batches: int):
        super().__init__(ledger.spark, ledger.path)
        self.batches = batches

    def record(self, trace_ids: Sequence[str], *details: Mapping[str, str]) -> None:
        if self.batches == 0:
            raise Stopped
        self.batches -= 1
        super().record(trace_ids, *details)
