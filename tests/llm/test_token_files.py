"""Tests for packed token files, using round trips and a hand-computed block encoding."""

import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text
from tests.llm.test_words import TOKENIZER
from tracemill.llm.pfor import pack_blocks, unpack_blocks
from tracemill.llm.token_files import (
    ShardReader,
    open_shard,
    read_token_files,
    write_token_files,
)


def test_outlier_is_stored_in_exception_list_without_increasing_bit_width():
    values = np.array([1000, 1001, 1002, 1003] * 32)
    values[4] += 0x1234 << 2
    data, offsets = pack_blocks(values)
    header = b"\xe8\x03\0\0" + bytes([2, 1, 2])
    low_bits = bytes([0b11_10_01_00] * 32)
    exception = b"\x04\x34\x12"
    assert data.tobytes() == header + low_bits + exception and offsets.tolist() == [
        0,
        42,
    ]


@given(st.integers(0, 32), st.integers(0, 600), st.floats(0, 0.3), st.floats(0, 100))
@settings(database=None, deadline=None, max_examples=300)
def test_blocks_round_trip_at_any_bit_width(bit_width, size, outlier_rate, percentile):
    rng = np.random.default_rng(size)
    values = rng.integers(
        np.where(rng.random(size) < outlier_rate, 2**32, 2**bit_width)
    )
    data, offsets = pack_blocks(values, percentile)
    assert unpack_blocks(data, offsets[:-1])[:size].tolist() == values.tolist()


def test_documents_round_trip_in_doc_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 10 * seed) for seed in range(30)),
        generate_text(0, 2000) * 160,
    ]
    rows = [(i * 7919 % 101 - 50, text) for i, text in enumerate(texts)] + [
        (-50, text) for text in "baa"
    ]
    output_dir = str(tmp_path / "100% tokens")
    docs = make_df(spark, [*rows, (None, "lost")], clashing="start shard")
    manifest = (
        write_token_files(docs, output_dir, end_id=0, shard_ids=1000)
        .orderBy("start")
        .collect()
    )
    # Simulate a partial shard file left behind by a failed task.
    Path(output_dir, "shards", "unfinished.pfor").write_bytes(b"PFOR")

    rows.sort(key=lambda row: (row[0], row[1] or ""))
    ids = [
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    start_offsets = accumulate(map(len, ids), initial=0)
    stream = list(chain.from_iterable(ids))
    checksums = (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids)
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows), start_offsets, map(len, ids), checksums, ids
        )
    )
    assert collect_sorted_tuples(read_token_files(spark, output_dir)) == expected

    assert len(manifest) > 4
    for entry in manifest:
        with open_shard(Path(output_dir, "shards", entry.shard).as_uri()) as file:
            start, stop = entry.n_tokens // 3, entry.n_tokens // 2
            assert (
                ShardReader(file).ids(start, stop).tolist()
                == stream[entry.start + start : entry.start + stop]
            )


def test_empty_input_produces_no_token_files(spark, tmp_path):
    assert write_token_files(make_df(spark, []), str(tmp_path), end_id=0).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
