"""Format conversations with typed content parts as training text.

Each turn is rendered as ``<|im_start|>role``, a newline, its parts, ``<|im_end|>`` and a newline. Text parts are
escaped to prevent special token injection. Each image, audio clip or document is replaced with a placeholder, and its
URI is recorded along with the number of tokens that the placeholder expands to.
"""

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, floor, lit, struct, transform

from tracemill.llm.subwords import BYTE_BPE_FILE, encode_byte_bpe, read_tokenizer
from tracemill.llm.tasks import SLICE_BYTES, Columns, map_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ATTACHMENT_KINDS = ("image", "audio", "document")

PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "milliseconds": "int",
    "pages": "int",
}

_SEGMENT_SCHEMA = """conv_id long, segment struct<stretch: long, piece: int>, text string, n_tokens long,
    loss_spans array<struct<start: long, stop: long>>,
    attachments array<struct<kind: string, uri: string, char_start: long, token_start: long, n_tokens: long>>"""
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ROLE_NEWLINE_TOKEN = "<|newline|>"
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class AttachmentTokenCosts:
    """Settings for converting attachment sizes to token counts. A missing or non-positive size counts as one unit."""

    patch_pixels: int = 28
    frame_milliseconds: int = 40
    page_tokens: int = 256


class Chunk(NamedTuple):
    """A span of formatted text. `n_tokens` is None if the count must come from the tokenizer."""

    text: str
    n_tokens: int | None = None
    in_loss: bool = False
    attachment: tuple[str, str | None] | None = None


class Flattener:
    """A visitor that flattens turns and their parts into a list of `chunks`."""

    def __init__(self, token_costs: AttachmentTokenCosts):
        self.expansion = token_costs
        self.chunks: list[Chunk] = []
        self.length = 0
        self._texts: list[str] = []
        self._in_loss = False

    def visit_turn(self, role: str, parts: Iterable[dict]) -> None:
        self._in_loss = role == "assistant"
        self._emit(
            Chunk(TURN_START, 1),
            Chunk(escape(role).replace("\n", _ROLE_NEWLINE_TOKEN) + "\n"),
        )
        for part in parts:
            kind = part["kind"] or "text"
            getattr(
                self,
                f"visit_{kind if kind in ('text', *ATTACHMENT_KINDS) else 'document'}",
            )(part)
        self._emit(Chunk(TURN_END, 1), Chunk("\n"))

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, since a special token could span several parts.
        self._texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        patch_size = self.expansion.patch_pixels
        self._attach(
            "image",
            part,
            _count_units(part["width"], patch_size)
            * _count_units(part["height"], patch_size),
        )

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio",
            part,
            _count_units(part["milliseconds"], self.expansion.frame_milliseconds),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document",
            part,
            _count_units(part["pages"], 1) * self.expansion.page_tokens,
        )

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        self._emit(Chunk(f"<|{kind}|>", n_tokens, attachment=(kind, part["uri"])))

    def _emit(self, *chunks: Chunk) -> None:
        if text := "".join(self._texts):
            chunks = (Chunk(escape(text), in_loss=self._in_loss), *chunks)
        self._texts.clear()
        self.chunks += chunks
        self.length += sum(len(chunk.text) for chunk in chunks)


def escape(text: str) -> str:
    """Escape special tokens by adding a backslash wherever ``<`` is followed by zero or more backslashes and ``|``."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into (role, content) pairs. Attachment placeholders are left in the content."""
    return [
        (unescape(role.replace(_ROLE_NEWLINE_TOKEN, "\n")), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return array(struct(lit("text").alias("kind"), text.alias("text")))


def format_conversations(
    turns: DataFrame,
    token_costs: AttachmentTokenCosts = AttachmentTokenCosts(),
    tokenizer_path: str | None = None,
    segment_turns: int = 1024,
    segment_chars: int = 4_000_000,
) -> DataFrame:
    """Format `turns`, with columns ``conv_id``, ``turn``, ``role`` and ``parts`` (structs with any of `PART_FIELDS`).

    Returns each conversation's ``text``, ``n_tokens`` (with attachments expanded), ``loss_spans`` (code point ranges of
    assistant text) and ordered ``attachments``. A conversation produces one row, unless its turn numbers cross a
    multiple of `segment_turns` or its length exceeds `segment_chars`. It is then split into multiple rows, formatted in
    parallel and ordered by ``segment``; offsets are relative to the start of each segment.

    Null turn numbers sort last. Duplicate turn numbers are kept and ordered by role and parts. A null role, text or
    parts array is treated as empty, and null parts are skipped. A null kind is treated as text and an unknown kind as a
    document. Rows with a null id form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer = read_tokenizer(tokenizer_path, BYTE_BPE_FILE)
    input_fields = turns.schema["parts"].dataType.elementType.names

    def normalize_part(part: Column) -> Column:
        fields = {
            name: part[name] if name in input_fields else lit(None)
            for name in PART_FIELDS
        }
        return struct(
            *(
                fields[name].cast(data_type).alias(name)
                for name, data_type in PART_FIELDS.items()
            )
        )

    def format_partition(batches: Iterator[Columns]) -> Iterator[list]:
        buffer, buffered_chars = [], 0
        for key, flattener in _iter_segments(
            _iter_rows(batches), token_costs, segment_chars
        ):
            buffer.append((key, flattener.chunks))
            if (buffered_chars := buffered_chars + flattener.length) >= SLICE_BYTES:
                yield _build_segment_columns(buffer, tokenizer)
                buffer, buffered_chars = [], 0
        if buffer:
            yield _build_segment_columns(buffer, tokenizer)

    turn_bucket = coalesce(floor(col("turn") / segment_turns), lit(2**63 - 1)).alias(
        "stretch"
    )
    keyed_df = turns.select(
        col("conv_id").cast("long"), turn_bucket, "turn", "role", "parts"
    )
    partitioned_df = keyed_df.repartition("conv_id", "stretch")
    sorted_df = partitioned_df.withColumn(
        "parts", transform("parts", normalize_part)
    ).sortWithinPartitions(*partitioned_df.columns)
    return map_partitions(sorted_df.drop("turn"), format_partition, _SEGMENT_SCHEMA)


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums for auditing them against their source.

    For each ``conv_id``, returns ``n_turns``, the SHA-256 of its newline-terminated roles and contents, the length and
    SHA-256 of the unescaped text under the loss mask, and ``formatted_chars``. A hash cannot be split across tasks, so
    each conversation is streamed through a single task, one segment at a time.
    """

    def digest_partition(batches: Iterator[Columns]) -> Iterator[list]:
        digests = (
            _compute_digest(conv_id, rows)
            for conv_id, rows in groupby(_iter_rows(batches), itemgetter(0))
        )
        while batch := list(islice(digests, _ROWS_PER_BATCH)):
            yield list(zip(*batch))

    sorted_df = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_partitions(
        sorted_df.select("conv_id", "text", "loss_spans"),
        digest_partition,
        _DIGEST_SCHEMA,
    )


def _count_units(size: int | None, unit_size: int) -> int:
    return max(math.ceil((size or 0) / unit_size), 1)


def _iter_rows(batches: Iterable[Columns]) -> Iterator[tuple]:
    for columns in batches:
        for offset in range(0, len(columns[0]), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.slice(offset, _ROWS_PER_BATCH).to_pylist()
                    for column in columns
                )
            )


def _iter_segments(
    rows: Iterable[tuple], token_costs: AttachmentTokenCosts, max_chars: int
) -> Iterator[tuple[tuple, Flattener]]:
    for (conv_id, turn_bucket), turns in groupby(rows, itemgetter(0, 1)):
        segment_idx, flattener = 0, Flattener(token_costs)
        for *_, role, parts in turns:
            if flattener.length >= max_chars:
                yield (conv_id, (turn_bucket, segment_idx)), flattener
                segment_idx = segment_idx + 1
                flattener = Flattener(token_costs)
            flattener.visit_turn(role or "", parts or ())
        yield (conv_id, (turn_bucket, segment_idx)), flattener


def _build_segment_columns(
    segments: list[tuple[tuple, list[Chunk]]], tokenizer: bytes
) -> list:
    """Build the output columns for completed segments, tokenizing their plain text chunks in one batch."""
    plain_texts = [
        chunk.text
        for chunk in chain.from_iterable(chunks for _, chunks in segments)
        if chunk.n_tokens is None
    ]
    token_counts = iter(
        np.diff(encode_byte_bpe(tokenizer, pa.array(plain_texts))[1]).tolist()
    )
    rows = []
    for key, chunks in segments:
        char_offset = 0
        token_offset = 0
        loss_spans = []
        attachments = []
        for chunk in chunks:
            n_tokens = chunk.n_tokens or next(token_counts)
            if chunk.in_loss:
                loss_spans.append((char_offset, char_offset + len(chunk.text)))
            if chunk.attachment:
                attachments.append(
                    (*chunk.attachment, char_offset, token_offset, n_tokens)
                )
            char_offset = char_offset + len(chunk.text)
            token_offset = token_offset + n_tokens
        rows.append(
            (
                *key,
                "".join(chunk.text for chunk in chunks),
                token_offset,
                loss_spans,
                attachments,
            )
        )
    return list(zip(*rows))


def _compute_digest(conv_id: int | None, segments: Iterable[tuple]) -> tuple:
    n_turns = 0
    turns_hash = hashlib.sha256()
    loss_chars = 0
    loss_hash = hashlib.sha256()
    formatted_chars = 0
    for _, formatted, loss_spans in segments:
        turns = parse_turns(formatted)
        loss_text = "".join(
            unescape(formatted[span["start"] : span["stop"]]) for span in loss_spans
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + len(turns)
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(formatted)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
