"""SentencePiece encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

Encoding starts from individual characters. A priority queue holds every adjacent pair that forms a piece, highest score
first with ties going to the leftmost. Each dequeued pair is merged or dropped based on a hash of the seed, document,
position and pair. The same word can therefore be segmented in many ways, while reruns and task retries stay
deterministic. With dropout disabled, the ids match those of the sentencepiece library.
"""

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tracemill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    make_list_array,
    mix64,
    concat_ranges,
    slice_by_size,
)
from tracemill.llm.subwords import SENTENCEPIECE_FILE, read_tokenizer
from tracemill.llm.tasks import with_computed_columns

SPACE_MARKER = "▁"

# The merge queue uses about 60 bytes per character and is fastest when it fits in the CPU cache.
_CHARACTERS_AT_ONCE = 128 << 10

# A linear scan finds a run's best pair faster than a heap for runs up to about this many characters.
_LONGEST_SCANNED_RUN = 256

_NO_MERGE = np.iinfo(np.int64).max
_POSITION_MASK = 2**32 - 1
_PROBE_TEXT = "  Twice  spaced,\tﬁne: 12\n"


def encode_pieces(
    docs: DataFrame, dropout: float = 0.1, seed: int = 0, model_path: str | None = None
) -> DataFrame:
    """Encode ``text``, adding the piece ``ids``, ``n_tokens`` and ``lossless`` (whether decoding restores the text).

    Existing columns with those names are replaced. Each merge is skipped with probability `dropout`, keyed by `seed`
    and the nullable ``doc_id``, so duplicate rows get identical ids. Null or empty text produces no ids, and empty input
    gives empty output. Out-of-vocabulary characters and literal space markers (U+2581) use byte fallback.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability.")
    model = read_tokenizer(model_path, SENTENCEPIECE_FILE)

    def encode_batch(texts: pa.Array, keys: pa.Array) -> tuple:
        pieces = load_pieces(model)
        texts = texts.fill_null("")
        ids = pieces.encode(texts.to_pylist(), keys.to_numpy().view(np.uint64), dropout)
        return ids, ids.value_lengths(), pc.equal(pieces.decode(ids), texts)

    inputs = ["text", xxhash64(lit(seed), "doc_id")]
    return with_computed_columns(
        docs, inputs, encode_batch, "ids array<int>, n_tokens long, lossless boolean"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing column with that name.

    A null array decodes to an empty string. Null, control and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    model = read_tokenizer(model_path, SENTENCEPIECE_FILE)
    return with_computed_columns(
        encoded_df, ["ids"], lambda ids: [load_pieces(model).decode(ids)], "text string"
    )


class PairTable:
    """A vectorized lookup table from id pairs to their index in sorted order. Missing pairs map to `absent`."""

    _SLOT_BITS = 20

    def __init__(self, sorted_pairs: list[tuple[int, int]]):
        keys = self._keys(*np.array(sorted_pairs).T)
        self.absent = len(keys)
        self._known = np.append(keys, np.uint64(_NO_MERGE))
        self._slots = np.full(2**self._SLOT_BITS, self.absent, np.int32)
        self._slots[self._slot(keys)] = np.arange(len(keys))
        self._slots[np.bincount(self._slot(keys), minlength=len(self._slots)) > 1] = -1

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys(left, right)
        indices = self._slots[self._slot(keys)].astype(np.int64)
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = np.searchsorted(self._known, keys[collisions])
        return np.where(self._known[indices] == keys, indices, self.absent)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << 32 | right).view(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA >> np.uint64(64 - self._SLOT_BITS)).view(np.int64)


class BpeVocabulary:
    """The vocabulary and merge rules of a SentencePiece BPE model with byte fallback and no normalization."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = (
            id_
            for id_ in range(len(processor))
            if not any(is_special(id_) for is_special in special_checks)
        )
        piece_to_id = {
            processor.id_to_piece(id_).replace(SPACE_MARKER, " "): id_
            for id_ in normal_ids
        }
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.characters = np.full(0x110000, self.unknown, np.int32)
        piece_bytes = [b""] * len(processor)
        for byte, id_ in enumerate(self.byte_ids):
            piece_bytes[id_] = bytes([byte])
        merges, self._joinable = {}, set()
        for piece, id_ in piece_to_id.items():
            piece_bytes[id_] = piece.encode()
            if len(piece) == 1:
                self.characters[ord(piece)] = id_
            for split in range(1, len(piece)):
                self._joinable.add(piece[split - 1 : split + 1])
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    merges[piece_to_id[piece[:split]], piece_to_id[piece[split:]]] = id_
        self.spellings = pa.array(piece_bytes)
        self.neighbours = PairTable(
            sorted(
                (piece_to_id[left], piece_to_id[right])
                for left, right in self._joinable
            )
        )
        self.merge_numbers = {
            pair: merge_id for merge_id, pair in enumerate(sorted(merges))
        }
        self.merges = PairTable(list(self.merge_numbers))
        self.results = np.array([merges[pair] for pair in self.merge_numbers])
        ranks = np.unique(
            [-processor.get_score(id_) for id_ in self.results.tolist()],
            return_inverse=True,
        )[1]
        self.priorities = np.append(ranks << 32, _NO_MERGE)

        probe_ids = self.encode([_PROBE_TEXT], np.zeros(1, np.uint64), 0.0)
        if self.unknown in self.byte_ids or probe_ids[0].as_py() != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                "Expected a BPE model with byte fallback, a leading blank and no normalisation."
            )

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        chunked_texts = [list(self._parts(text and f" {text}")) for text in texts]
        offsets, chunks = zip(*chain.from_iterable(chunked_texts))
        n_chunks = list(map(len, chunked_texts))
        lengths = np.array(list(map(len, chunks)))
        keys = np.repeat(keys, n_chunks) + np.array(offsets, np.uint64)
        batches = slice_by_size(lengths, _CHARACTERS_AT_ONCE)
        ids, counts = zip(
            *(
                self._encode(
                    "".join(chunks[batch]), lengths[batch], keys[batch], dropout
                )
                for batch in batches
            )
        )
        return make_list_array(
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(counts))[lengths_to_offsets(n_chunks)],
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)), flat_ids, self.unknown
        )
        piece_bytes = make_list_array(
            self.spellings.take(flat_ids),
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )
        texts = pc.binary_join(piece_bytes, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace").removeprefix(" ") for text in texts],
            pa.string(),
        )

    def _parts(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield (offset, chunk) pairs sized for the merge queue, splitting only at boundaries no merge can cross."""
        start, stop = 0, _CHARACTERS_AT_ONCE
        while stop < len(text):
            if text[stop - 1 : stop + 1] in self._joinable:
                stop += 1
            else:
                yield start, text[start:stop]
                start, stop = stop, stop + _CHARACTERS_AT_ONCE
        yield start, text[start:]

    def _encode(
        self, joined_text: str, lengths: np.ndarray, keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, ...]:
        """Encode concatenated chunks, returning the flattened ids and the token count of each chunk."""
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        symbols = MergeCandidates(
            self, self.characters[code_points], lengths, keys, dropout
        ).work_off()

        positions = np.flatnonzero(symbols >= 0)
        ids = symbols[positions]
        counts = np.ones(len(positions), np.int64)
        oov_indices = np.flatnonzero(ids == self.unknown)
        oov_code_points = code_points[positions[oov_indices]]
        counts[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        ids = np.repeat(ids.astype(np.int32), counts)
        utf8 = oov_code_points.tobytes().decode("utf-32-le").encode()
        ids[ids == self.unknown] = self.byte_ids[np.frombuffer(utf8, np.uint8)]
        return ids, np.diff(
            lengths_to_offsets(counts)[
                np.searchsorted(positions, lengths_to_offsets(lengths))
            ]
        )


class MergeCandidates:
    """The symbols of a batch of texts, stored as linked lists with a candidate merge at each position.

    No merge can span two characters that are never adjacent in any piece. These boundaries split the texts into *runs*
    (mostly words) with independent merge queues, so all runs can advance one step in a single vectorized operation.
    """

    def __init__(
        self,
        pieces: BpeVocabulary,
        char_ids: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self.pieces = pieces
        self.threshold = np.uint64(round(dropout * 2**32))
        # Both ends of every run link to a trailing sentinel symbol that never merges.
        self.edge = len(char_ids)
        self.symbols = np.append(char_ids, pieces.unknown).astype(np.int64)
        self.keys = concat_ranges(keys.view(np.int64), lengths).view(np.uint64)
        pair_indices = pieces.neighbours.find(self.symbols[:-1], self.symbols[1:])
        is_boundary = np.append(True, pair_indices == pieces.neighbours.absent)
        is_boundary[lengths_to_offsets(lengths)] = True
        self.cuts = np.flatnonzero(is_boundary)
        self.before, self.after = np.arange(-1, self.edge), np.arange(1, self.edge + 2)
        self.before[self.cuts] = self.after[self.cuts - 1] = self.edge
        self.offers, self.entries = np.empty_like(self.symbols), np.empty_like(
            self.symbols
        )
        self._offer(np.arange(len(self.symbols)))

    def work_off(self) -> np.ndarray:
        """Process all candidate merges and return the id of the piece starting at each character, or -1 if none."""
        runs = np.column_stack([self.cuts[:-1], self.cuts[1:]])
        is_long = np.diff(self.cuts) > _LONGEST_SCANNED_RUN
        for start, stop in runs[is_long].tolist():
            self._work_off_heap(start, stop)
        # Reverse the runs so that `reduceat` does not scan the gaps between them.
        runs = runs[~is_long][::-1]
        while len(runs):
            best_entries = np.minimum.reduceat(self.entries, runs.ravel())[::2]
            active = np.flatnonzero(best_entries != _NO_MERGE)
            runs = runs.take(active, axis=0)
            positions = best_entries[active] & _POSITION_MASK
            self.entries[positions] = _NO_MERGE
            self._merge(positions[self._survives(positions, self.offers[positions])])
        return self.symbols[:-1]

    def _survives(self, positions: np.ndarray, merge_ids: np.ndarray) -> np.ndarray:
        return (
            mix64(self.keys[positions] + merge_ids.view(np.uint64) * GOLDEN_GAMMA)
            >> np.uint64(32)
            >= self.threshold
        )

    def _offer(self, positions: np.ndarray) -> None:
        self.offers[positions] = merge_ids = self.pieces.merges.find(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.entries[positions] = self.pieces.priorities[merge_ids] | positions

    def _merge(self, positions: np.ndarray) -> None:
        self.entries[self.after[positions]] = _NO_MERGE
        self._splice(positions, self.offers[positions])
        self._offer(np.concatenate([positions, self.before[positions]]))

    def _splice(self, positions: np.ndarray | int, merge_ids: np.ndarray | int) -> None:
        right_positions = self.after[positions]
        self.symbols[positions], self.symbols[right_positions] = (
            self.pieces.results[merge_ids],
            -1,
        )
        self.after[positions] = next_positions = self.after[right_positions]
        self.before[next_positions] = positions

    def _work_off_heap(self, start: int, stop: int) -> None:
        def get_merge_id(position: int) -> int | None:
            return self.pieces.merge_numbers.get(
                (
                    self.symbols.item(position),
                    self.symbols.item(self.after.item(position)),
                )
            )

        heap = sorted(
            zip(self.entries[start:stop].tolist(), self.offers[start:stop].tolist())
        )
        while heap and heap[0][0] != _NO_MERGE:
            entry, merge_id = heapq.heappop(heap)
            position = entry & _POSITION_MASK
            if (
                get_merge_id(position) == merge_id
                and self._survives(np.array([position]), np.array([merge_id]))[0]
            ):
                self._splice(position, merge_id)
                for changed_position in (position, self.before.item(position)):
                    if (merge_id := get_merge_id(changed_position)) is not None:
                        heapq.heappush(
                            heap,
                            (
                                self.pieces.priorities.item(merge_id)
                                | changed_position,
                                merge_id,
                            ),
                        )


@lru_cache(maxsize=1)
def load_pieces(model: bytes) -> BpeVocabulary:
    return BpeVocabulary(model)
