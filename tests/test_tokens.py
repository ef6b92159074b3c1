"""Tests for parsing tokens and packet properties from valid and malformed input."""

import math
import re
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    packet,
    make_packet_df,
    make_tcp_packet,
    collect_sorted_tuples,
    make_udp_packet,
)
from tracemill.functions import tokens
from tracemill.operators.properties import PROPERTIES, parse_packet_properties

PARSER_CASES = {
    tokens.tokens: {
        None: None,
        "": [""],
        "6": ["6"],
        "6,": ["6", ""],
        " 6,,17": [" 6", "", "17"],
    },
    tokens.number: {
        **dict.fromkeys(["80", "080", "+80.", ".8e2", "\t80\x0b\x0c\r\n "], 80.0),
        **dict.fromkeys(
            [
                None,
                "",
                ".",
                "NaN",
                "Infinity",
                "1e400",
                "True",
                "0x10",
                "1d",
                '"80"',
                "\x0080",
            ]
        ),
    },
    tokens.whole_number: {
        "2147483647": 2**31 - 1,
        "1e3": 1000,
        "-0": 0,
        "2147483648": None,
        "-1": None,
        "1.5": None,
    },
    tokens.hex_word: {
        "0x0010": 16,
        "0X10": 16,
        " 10 ": 16,
        "FFFFFFFF": 2**32 - 1,
        "0x": None,
        "100000000": None,
    },
    tokens.address: {
        **{
            "1.2.3.4": 0x01020304,
            " 001.002.003.004\t": 0x01020304,
            "255.255.255.255": 2**32 - 1,
        },
        **dict.fromkeys(
            ["1.2.3.256", "1.2.3", "1.2.3.4.5", "1. 2.3.4", "0001.2.3.4", "::1", ""]
        ),
    },
    tokens.microseconds: {
        **{
            "1673269200.999999999": 1673269200999999,
            "9999999999.1": 9999999999100000,
            " 7 ": 7000000,
        },
        **dict.fromkeys(
            ["7.", ".5", "-1", "1e3", "10000000000", "1.0000000000", "1,2"]
        ),
    },
}


def read(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(col("text"))).collect())


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parses_known_inputs(spark, reader):
    assert read(spark, reader, PARSER_CASES[reader]) == PARSER_CASES[reader]


def test_parsers_match_python_on_random_input(spark):
    def parse_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    def parse_hex_word(text):
        return (
            int(text, 16) if re.fullmatch(r"\s*(0x)?[0-9a-f]{1,8}\s*", text) else None
        )

    rng = Random(1)
    texts = {
        "".join(rng.choices("00199..e+-xd \t", k=rng.randrange(9)))
        for _ in range(20_000)
    }
    assert read(spark, tokens.number, texts) == {
        text: parse_float(text) for text in texts
    }
    assert read(spark, tokens.hex_word, texts) == {
        text: parse_hex_word(text) for text in texts
    }


def test_properties_use_only_outermost_header(spark):
    packets = [
        make_tcp_packet(0, 1, 2, (4000, 80), 0x12, size=1),
        make_udp_packet(0, 1, 2, (53, 5353), size=2, tcp_flags="0x02"),
        make_tcp_packet(
            0,
            1,
            2,
            size=3,
            ip_proto="47,6",
            ip_src="0.0.0.9,0.0.0.1",
            ip_dst=",0.0.0.2",
        ),
        packet(frame_len=4, ip_version=6, tcp_dstport=80),
    ]
    assert collect_sorted_tuples(
        parse_packet_properties(make_packet_df(spark, packets), *PROPERTIES),
        *PROPERTIES[1:],
    ) == [
        (1, 6, 1, 2, 4000, 80, 0x12),
        (2, 17, 1, 2, 53, 5353, None),
        (3, 47, 9, None, None, None, None),
        (4, None, None, None, None, None, None),
    ]


def test_parse_packet_properties_accepts_already_typed_input(spark):
    packets_df = make_packet_df(spark, [make_tcp_packet(0, 1, 2), packet(frame_len=9)])
    typed_df = parse_packet_properties(packets_df, *PROPERTIES)
    assert collect_sorted_tuples(
        parse_packet_properties(typed_df, "size", required=["source"]), "source", "size"
    ) == [(1, 60)]
