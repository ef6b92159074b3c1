"""A small synthetic archive with the dirtiest, most skewed data the tables allow. All corruption is deliberate."""

from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    ACK,
    START_EPOCH_SEC,
    SYN,
    Packet,
    host,
    make_ip_packet,
    to_tsv_line,
    packet,
    make_packet_table,
    make_tcp_packet,
    make_udp_packet,
)
from tracemill.schema import PACKET_FIELDS

TRACE_IDS = [
    f"2023{month:02}{day:02}{hour}00"
    for month in (1, 2)
    for day in (9, 10, 20)
    for hour in (13, 23)
]
SKEWED_TRACE_ID = TRACE_IDS[2]
SCANNER = 0x0A000063
VICTIM = 0xC6120001
SERVER = 0xC6120102

MALFORMED_VALUES = [
    *(
        None,
        "",
        ",",
        " ",
        "6,",
        ",6",
        "6,,17",
        "47,47,6",
        "4,6",
        "1,1",
        "1.0",
        "\t1\x0b",
        " 4",
    ),
    *(
        "080",
        "+80.",
        ".8e2",
        "-0",
        "0",
        "-5",
        "80.5",
        "1e400",
        "2147483647",
        "2147483648",
        "9e9",
        "1e-3",
    ),
    *(
        "NaN",
        "Infinity",
        "True",
        "1d",
        "1f",
        '"80"',
        "8 0",
        "\u0668\u0660",
        "80\u00a0",
        "\x0080",
        "1_0",
        ".",
        "e5",
    ),
    *(
        "0x10",
        "0X12",
        "ff",
        "0x",
        "0xffffffff",
        "0x100000000",
        " 0x0002\x0c",
        "0x0002,0x0012",
    ),
    *(
        "10.0.0.1",
        "010.000.0.001",
        " 10.0.0.2\t",
        "10.0.0.256",
        "10.0.0",
        "1.2.3.4.5",
        "::1",
        "255.255.255.255",
    ),
    *(
        "10.0.0.1,10.0.0.2",
        "0.0.0.0",
        "15.9999999",
        "1673269201.",
        "1673269201.1234567891",
        " 1673269201.5 ",
    ),
]


def write_edge_case_archive(output_dir: Path) -> str:
    rng = Random(7)
    tables = {
        "packets": make_packet_table(_generate_packets(rng) + _generate_pings()),
        "trace_lines": _generate_trace_lines(rng),
        "file_listing": _generate_file_listing(),
        "trace_ledger": _generate_trace_ledger(rng),
        "trace_labels": _generate_trace_labels(rng),
        "anomaly_labels": _generate_anomaly_labels(rng),
        "lineitem": _generate_lineitem(rng),
        "events": _generate_events(rng),
        "load_ledger": _generate_load_ledger(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_traffic(rng: Random, count: int) -> list[Packet]:
    """Generate traffic among a few hosts, with coarse timestamps so that ties and boundary values are common."""
    clients = [
        0x0A000001,
        0x0A000002,
        0x0A000103,
        0x0A010004,
        *range(0x0B000000, 0x0B000008),
    ]
    rows = []
    for _ in range(count):
        second = rng.randrange(840) / 2
        size = rng.choice([60, 60, 66, 576, 1514])
        endpoints = [
            rng.choice(clients),
            rng.choice([SERVER, SERVER, VICTIM, *clients[:2]]),
        ]
        ports = [rng.choice([4000, 50000]), rng.choice([53, 80, 443])]
        if rng.random() < 0.4:
            endpoints, ports = endpoints[::-1], ports[::-1]
        flags = rng.choice([SYN, SYN | ACK, ACK, 0x18, 0x1FF])
        window_size = rng.randrange(10**6)
        candidates = [
            make_tcp_packet(second, *endpoints, ports, flags, tcp_winsize=window_size),
            make_udp_packet(second, *endpoints, ports),
            make_ip_packet(second, *endpoints),
        ]
        ttl = rng.choice([0, 32, 57, 60, 60, 60, 64, 120, 250])
        rows.append(
            {
                **rng.choices(candidates, [6, 2, 1])[0],
                "frame_len": str(size),
                "ip_ttl": str(ttl),
            }
        )
    return rows


def _generate_attacks() -> list[Packet]:
    return [
        *(
            make_tcp_packet(61 + i // 2, SCANNER, VICTIM, (4000, 1 + i), SYN)
            for i in range(40)
        ),
        *(
            make_tcp_packet(200 + i, SCANNER + 1, VICTIM + 9 + i, (4000, 22), SYN)
            for i in range(40)
        ),
        *(
            make_tcp_packet(
                120 + i / 10, 0x20000000 + 999 * i, VICTIM, (1024 + i, 80), SYN
            )
            for i in range(200)
        ),
        *(
            make_udp_packet(240 + i / 2, 0x30000000 + i, VICTIM, (123, 4000), size=490)
            for i in range(60)
        ),
        *(
            make_ip_packet(300, SCANNER + 100 * i, SCANNER + 100 * (i + 1))
            for i in range(5)
        ),
    ]


def _generate_pings() -> list[Packet]:
    return [
        make_ip_packet(
            480 + i,
            SCANNER + i % 2,
            VICTIM,
            trace_id=SKEWED_TRACE_ID,
            frame_len=MALFORMED_VALUES[i],
        )
        for i in range(20)
    ]


def _corrupt_packets(rng: Random, rows: list[Packet]) -> list[Packet]:
    corrupted_rows = [
        {
            **row,
            **{
                field: rng.choice(MALFORMED_VALUES)
                for field in PACKET_FIELDS
                if rng.random() < 0.04
            },
        }
        for row in rows
    ]
    return corrupted_rows + rng.choices(corrupted_rows, k=len(corrupted_rows) // 10)


def _generate_packets(rng: Random) -> list[Packet]:
    traces = {
        trace_id: _corrupt_packets(rng, _generate_traffic(rng, 90))
        for trace_id in [*TRACE_IDS, "2023", "a b+c%2F=.x"]
    }
    traces[SKEWED_TRACE_ID] += (
        _corrupt_packets(rng, _generate_attacks() + _generate_traffic(rng, 300))
        + [make_tcp_packet(5, SERVER, SERVER)] * 300
    )
    traces[TRACE_IDS[1]] = traces[TRACE_IDS[0]]
    traces["202303010000"] = [
        packet(**dict.fromkeys(PACKET_FIELDS, value)) for value in MALFORMED_VALUES
    ]
    traces["202303020000"] = [packet(**dict.fromkeys(PACKET_FIELDS))]
    traces["202303030000"] = [packet(**{field: field for field in PACKET_FIELDS})]
    traces["202304010000"] = [
        packet(time_epoch=second, frame_len=86, ip_version=6) for second in (0, 19, 20)
    ]
    rows = [
        {**row, "trace_id": trace_id}
        for trace_id, trace_packets in traces.items()
        for row in trace_packets
    ]
    return rng.sample(rows, len(rows))


def _generate_trace_lines(rng: Random) -> pa.Table:
    def generate_valid_lines(count: int) -> list[str]:
        lines = (
            to_tsv_line(row)
            for row in _corrupt_packets(rng, _generate_traffic(rng, count))
        )
        return [line for line in lines if line.count("\t") == len(PACKET_FIELDS) - 1]

    malformed_lines = ["", "cut\toff", "\t" * 23, 'tool says "oops', "x" * 70_000, ""]
    files = {
        TRACE_IDS[0]: generate_valid_lines(30),
        TRACE_IDS[3]: generate_valid_lines(20) + malformed_lines,
        TRACE_IDS[4]: ["wrong;separator"] * 3,
        "202301091400": generate_valid_lines(200),
        "202305011300": [
            *generate_valid_lines(20),
            "\t" * 22,
            "\t".join(PACKET_FIELDS),
        ],
        "202305021300": malformed_lines + generate_valid_lines(20),
        "202305031300": [""],
        "new file+1%41": generate_valid_lines(5),
    }
    rows = [
        (name, 3 * i + 1, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return _make_table(
        rng.sample(rows, len(rows)),
        file_name="string",
        line_pos="int64",
        line_text="string",
    )


def _generate_file_listing() -> pa.Table:
    paths = [
        *(
            f"/a/unzipped/{name}"
            for name in ["202305011300.dump", "20230401", "2023041.dump", "README", ""]
        ),
        *(
            f"/a/unzipped/{trace_id}{suffix}"
            for trace_id in TRACE_IDS[:8]
            for suffix in (".dump", ".dump.md5")
        ),
        *(
            f"/a/extracted/{name}"
            for name in [
                *TRACE_IDS[2:],
                "202305011300",
                " 202305011300\t",
                "notes",
                "Notes",
            ]
        ),
        *(
            "/b/extracted/202305011300",
            "/a/Extracted/202306011300",
            "/a/extracted/old/202307011300",
            "202308011300",
        ),
    ]
    rows = [(path, 1000 + i, datetime(2023, 6, 1)) for i, path in enumerate(paths)]
    return _make_table(
        rows, file_path="string", size_bytes="int64", modified_at="timestamp[us]"
    )


def _generate_trace_ledger(rng: Random) -> pa.Table:
    table_names = [
        f"a{trace_id}a" for trace_id in [*TRACE_IDS[:9], "209901010000", "a"]
    ] + ["aa", TRACE_IDS[9], f"A{TRACE_IDS[9]}a"]
    column_choices = [
        table_names,
        ["ok", "failed", "failed", "OK"],
        [None, "", "disk full", "Timeout"],
    ]
    rows = _generate_random_rows(
        rng, 50, *column_choices, [None, datetime(2023, 3, 1), datetime(2023, 3, 2)]
    )
    return _make_table(
        rows,
        table_name="string",
        outcome="string",
        reason="string",
        processed_at="timestamp[us]",
    )


def _generate_load_ledger(rng: Random) -> pa.Table:
    timestamps = [
        None,
        datetime(2023, 3, 1),
        datetime(2023, 3, 2),
        datetime(2023, 3, 2, microsecond=1),
    ]
    rows = _generate_random_rows(
        rng,
        50,
        [*TRACE_IDS, "209901010000", "", f" {TRACE_IDS[0]}"],
        ["ok", "ok", "failed", "skipped"],
        timestamps,
    )
    return _make_table(
        rows, trace_id="string", outcome="string", loaded_at="timestamp[us]"
    )


def _generate_trace_labels(rng: Random) -> pa.Table:
    rows = [
        (trace_id, rng.choice(["normal", "port_scan"]))
        for trace_id in [*TRACE_IDS, "202303020000", "unknown"]
    ]
    rows += [rows[0], (TRACE_IDS[1], None), (TRACE_IDS[2], "Normal"), ("2023", None)]
    return _make_table(rows, trace_id="string", verdict="string")


def _generate_anomaly_labels(rng: Random) -> pa.Table:
    addresses = [
        None,
        None,
        None,
        host(SCANNER),
        host(VICTIM),
        f" {host(SERVER)}",
        "010.0.0.1",
        "10.0.0.999",
        "",
    ]
    ports = [None, None, None, None, 0, 80, 4000]
    start_times = [None, START_EPOCH_SEC + 61, START_EPOCH_SEC + 120, -(2**63), -90]
    end_times = [None, START_EPOCH_SEC + 70, START_EPOCH_SEC + 400, 2**63 - 1, 30]
    trace_ids = [
        SKEWED_TRACE_ID,
        SKEWED_TRACE_ID,
        TRACE_IDS[0],
        "202304010000",
        "unknown",
    ]
    attacks = [None, "syn_flood", "port_scan"]
    rows = _generate_random_rows(
        rng,
        300,
        range(40),
        trace_ids,
        addresses,
        ports,
        addresses,
        ports,
        start_times,
        end_times,
        attacks,
    )
    endpoint_types = {
        "src_ip": "string",
        "src_port": "int32",
        "dst_ip": "string",
        "dst_port": "int32",
    }
    time_range_types = {"start_sec": "int64", "end_sec": "int64"}
    return _make_table(
        rows + rows[:9],
        label_id="int64",
        trace_id="string",
        **endpoint_types,
        **time_range_types,
        attack="string",
    )


def _generate_lineitem(rng: Random) -> pa.Table:
    edge_case_discounts = [None, float("nan"), float("inf"), -0.0, 0.0, 0.05]
    prices = [1e9 + rng.random() * 1000 for _ in range(400)]
    rows = [
        *_generate_random_rows(
            rng,
            400,
            ["A", "A", "a", "", None],
            range(-3, 9),
            prices,
            edge_case_discounts,
            [0.1],
        ),
        ("N", *[None] * 4),
    ]
    numeric_types = dict.fromkeys(
        ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], "double"
    )
    return _make_table(rows, l_returnflag="string", **numeric_types)


def _generate_events(rng: Random) -> pa.Table:
    timestamps = [None, datetime(2024, 1, 1, 23, 59, 59), datetime(2024, 1, 2)]
    rows = _generate_random_rows(
        rng,
        60,
        timestamps,
        [None, "", "view", "View", "\u00e9", "e\u0301", "\U0001f600", "\uff5e"],
        ["a,b"],
    )
    return _make_table(
        [*rows, (datetime(2024, 1, 3), None, None)],
        ts="timestamp[us]",
        event_type="string",
        props="string",
    )


def _generate_random_rows(rng: Random, count: int, *column_choices) -> list[tuple]:
    return [
        tuple(rng.choice(values) for values in column_choices) for _ in range(count)
    ]


def _make_table(rows: list[tuple], **column_types: str) -> pa.Table:
    return pa.table(
        {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(column_types.items(), zip(*rows))
        }
    )
