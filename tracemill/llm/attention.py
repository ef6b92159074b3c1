"""A one-layer causal self-attention network in NumPy, with backpropagation.

Each text is split into windows of twice the `stride` that overlap by half. A window predicts only the tokens of its
second half, so each token is predicted once, with at least `stride` tokens of context where available.
With a single head, the key projection is absorbed into the query projection, and the value projection into the next
layer.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info
from numpy.lib.stride_tricks import sliding_window_view

from tracemill.llm.arrays import lengths_to_offsets

# Input id of the beginning-of-sequence token. Subword ids come after it.
START_ID = 0

# exp2 is twice as fast as exp on CPUs where NumPy vectorises it, and half as fast elsewhere. Each executor picks the
# faster base and scales its logits to match.
_USE_EXP2 = "AVX512" in opt_func_info("^exp2$", "float32").get("exp2", {}).get(
    "ff", {}
).get("current", "")
_POWER, _UNIT = (np.exp2, math.log2(math.e)) if _USE_EXP2 else (np.exp, 1.0)

# Logits are clipped so that softmax is stable without subtracting the maximum.
_MAX_LOGIT = 30

_CACHE_LINE_BYTES = 64

_WINDOWS_AT_ONCE = 128


@dataclass(frozen=True)
class Architecture:
    """Model dimensions: vocabulary size (`inputs`), embedding `width` (must be even), `hidden` units and `classes`."""

    inputs: int = 1024
    width: int = 16
    hidden: int = 16
    classes: int = 64
    stride: int = 16

    def shapes(self) -> dict[str, tuple[int, int]]:
        return {
            "embedding": (self.inputs, self.width),
            "query": (self.width, self.width),
            "distance_bias": (1, 2 * self.stride),
            "from_token": (self.hidden, self.width),
            "from_context": (self.hidden, self.width),
            "hidden_bias": (self.hidden, 1),
            "output": (self.classes, self.hidden),
        }

    def named(self, parameters: np.ndarray) -> SimpleNamespace:
        """Return the named weight matrices as views of a flat parameter vector."""
        shapes = self.shapes()
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes.values()])
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(shapes.items(), parts)
            }
        )

    def initial_parameters(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        scales = {
            name: 0 if name.endswith("bias") else shape[1] ** -0.5
            for name, shape in self.shapes().items()
        }
        parts = [
            rng.normal(0, scales[name], shape).ravel()
            for name, shape in self.shapes().items()
        ]
        return np.concatenate(parts).astype(np.float32)


class Windows(NamedTuple):
    """Sliding windows of `inputs`, with `targets` for the second half of each.

    `real` marks the non-padding targets, and `opens` marks the first window of each text.
    """

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray
    opens: np.ndarray

    @classmethod
    def over(
        cls, inputs: np.ndarray, targets: np.ndarray, offsets: np.ndarray, stride: int
    ) -> "Windows":
        """Build windows over non-empty texts. Each token is both a target and the input for the next target."""
        lengths = np.diff(offsets)
        window_offsets = lengths_to_offsets(-(-lengths // stride))
        pad_positions = np.repeat(offsets[1:], -lengths % stride)
        shifted_inputs = np.roll(inputs, 1)
        shifted_inputs[offsets[:-1]] = START_ID
        stream = np.insert(shifted_inputs, np.pad(pad_positions, (stride, 0)), START_ID)
        padded_targets = np.insert(targets, pad_positions, -1)
        padded_targets = padded_targets.reshape(-1, stride)
        is_first = np.zeros(window_offsets[-1], bool)
        is_first[window_offsets[:-1]] = True
        input_windows = sliding_window_view(stream, 2 * stride)[::stride]
        return cls(
            input_windows, np.maximum(padded_targets, 0), padded_targets >= 0, is_first
        )

    def take(self, indices: np.ndarray | slice) -> "Windows":
        if isinstance(indices, slice):
            return Windows(*(part[indices] for part in self))
        return Windows(
            self.inputs[indices], *(part.take(indices, axis=0) for part in self[1:])
        )

    def batches(self, size: int) -> Iterator["Windows"]:
        """Split the windows, in order, into nearly equal batches of at most `size`."""
        num_batches = -(-len(self.opens) // size)
        base_size, remainder = divmod(len(self.opens), num_batches)
        offsets = lengths_to_offsets(
            base_size + (np.arange(num_batches) < remainder)
        ).tolist()
        return map(self.take, map(slice, offsets, offsets[1:]))


@contextmanager
def row_by_row() -> Iterator[None]:
    """Temporarily shrink the ufunc buffers, since NumPy copies a broadcast row unless it is longer than they are."""
    with np.errstate():
        np.setbufsize(1024)
        yield


class Network:
    """Predicts the class of each next token. The weights are views of `parameters`, so in-place updates take effect.

    After the attention layer, activations have one column per token, because NumPy is fastest along long rows. BLAS
    multiplies small matrices without copying unless only the right operand is transposed, so the layouts avoid that.
    """

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        self.architecture = architecture
        self.weights = architecture.named(parameters)
        stride = architecture.stride
        self._distances = stride + np.arange(stride)[:, None] - np.arange(2 * stride)
        self._causal = self._distances >= 0
        self._distance_bins = np.where(
            self._causal, self._distances, 2 * stride
        ).ravel()
        self._cells = np.arange(self.weights.embedding.size // 2).reshape(
            architecture.inputs, -1
        )
        # Transposing by multiplying with the identity is faster than copying.
        self._identity = np.eye(architecture.width, dtype=parameters.dtype, order="F")
        self._gradient = np.zeros_like(parameters)
        self._gradients = architecture.named(self._gradient)
        self._room = lru_cache(maxsize=2)(
            partial(_Room, architecture, parameters.dtype)
        )

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log-probability of each non-padding target, in order.

        The `windows` must be consecutive: adjacent windows share the embeddings of their overlapping half.
        """
        weights = self.weights
        stride = self.architecture.stride
        stream = np.concatenate(
            [windows.inputs[:1, :stride], windows.inputs[:, stride:]], dtype=np.intp
        ).ravel()
        output = weights.output * _UNIT
        position_weights = self._closeness()
        probs, totals = np.empty((2, windows.targets.size), output.dtype)
        for start in range(0, len(windows.opens), _WINDOWS_AT_ONCE):
            is_first, targets = (
                part[start : start + _WINDOWS_AT_ONCE]
                for part in (windows.opens, windows.targets)
            )
            bufs = self._room(len(is_first))
            batch_slice = slice(start * stride, start * stride + targets.size)
            inputs = stream[batch_slice.start : batch_slice.stop + stride]
            _gather(weights.embedding, inputs, bufs.stream)
            np.matmul(self._identity, bufs.stream.T, out=bufs.stream_columns)
            queries = np.matmul(
                bufs.stream[stride:], weights.query, out=bufs.contexts.rows
            )
            queries *= _UNIT
            np.matmul(bufs.contexts.windows, bufs.stream_keys, out=bufs.attention)
            _attention_softmax(bufs, position_weights, is_first)
            np.matmul(bufs.attention, bufs.stream_values, out=bufs.contexts.windows)
            np.matmul(
                weights.from_token, bufs.stream_columns[:, stride:], out=bufs.hidden
            )
            self._classify(bufs, output)
            _gather(bufs.odds.ravel(), bufs.cells_of(targets), probs[batch_slice])
            np.add.reduce(bufs.odds, out=totals[batch_slice])
        probs /= totals
        return np.log(probs, out=probs)[windows.real.ravel()]

    def gradient(self, windows: Windows) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood. The next call overwrites the returned array."""
        bufs = self._forward(windows)
        weights = self.weights
        stride = self.architecture.stride
        flat_grad = self._gradient
        gradients = self._gradients
        tokens = bufs.tokens.rows
        contexts = bufs.contexts.rows

        loss_weights = windows.real.ravel().astype(flat_grad.dtype)
        loss_weights /= int(np.count_nonzero(windows.real))
        grad_logits = bufs.odds
        grad_logits *= loss_weights / np.add.reduce(grad_logits)
        np.subtract.at(
            grad_logits.ravel(), bufs.cells_of(windows.targets), loss_weights
        )
        np.matmul(grad_logits, bufs.hidden.T, out=gradients.output)

        # Large results reuse buffers that are no longer needed and are still in the CPU cache.
        is_active = bufs.hidden > 0
        grad_hidden = _blocked_matmul(weights.output.T, grad_logits, bufs.hidden)
        grad_hidden *= is_active
        np.matmul(grad_hidden, tokens, out=gradients.from_token)
        np.matmul(grad_hidden, contexts, out=gradients.from_context)
        gradients.hidden_bias[:] = _row_sums(grad_hidden)

        grad_scores = bufs.by_score
        grad_contexts = bufs.by_context
        grad_queries = bufs.contexts
        contexts *= np.matmul(
            grad_hidden.T, weights.from_context, out=grad_contexts.rows
        )
        weighted_grad_sums = _row_sums(bufs.contexts.windows)
        np.matmul(self._identity, grad_contexts.rows.T, out=bufs.contexts.columns)
        np.matmul(bufs.contexts.column_windows, bufs.embedded.mT, out=grad_scores)
        grad_scores -= weighted_grad_sums
        grad_scores *= bufs.attention
        grad_distance_bias = np.bincount(
            self._distance_bins, np.add.reduce(grad_scores).ravel()
        )
        gradients.distance_bias[0] = grad_distance_bias[: 2 * stride]
        np.matmul(grad_scores, bufs.embedded, out=grad_queries.windows)
        grad_embedded = np.matmul(
            bufs.attention.mT, grad_contexts.windows, out=bufs.embedded
        )
        grad_embedded += np.matmul(
            grad_scores.mT, bufs.queries.windows, out=bufs.by_key
        )
        np.matmul(tokens.T, grad_queries.rows, out=gradients.query)
        grad_tokens = np.matmul(
            grad_hidden.T, weights.from_token, out=grad_contexts.rows
        )
        grad_tokens += np.matmul(grad_queries.rows, weights.query.T.copy(), out=tokens)
        grad_embedded[:, stride:] += grad_tokens.reshape(grad_queries.windows.shape)
        gradients.embedding.fill(0)
        indices = _gather(self._cells, windows.inputs, bufs.embedding_cells)
        np.add.at(
            _view_as_complex(gradients.embedding),
            indices.ravel(),
            _view_as_complex(grad_embedded),
        )
        return flat_grad

    def _forward(self, windows: Windows) -> "_Room":
        bufs = self._room(len(windows.opens))
        weights = self.weights
        embedded = _gather(weights.embedding, windows.inputs, bufs.embedded)
        bufs.tokens.windows[:] = embedded[:, self.architecture.stride :]
        np.matmul(
            np.asfortranarray(weights.from_token), bufs.tokens.rows.T, out=bufs.hidden
        )
        queries = np.matmul(bufs.tokens.rows, weights.query, out=bufs.queries.rows)
        np.matmul(self._identity * _UNIT, queries.T, out=bufs.contexts.columns)
        np.matmul(bufs.contexts.column_windows, embedded.mT, out=bufs.attention)
        _attention_softmax(bufs, self._closeness(), windows.opens)
        np.matmul(bufs.attention, embedded, out=bufs.contexts.windows)
        self._classify(bufs, weights.output * _UNIT)
        return bufs

    def _closeness(self) -> np.ndarray:
        """Return the exponentiated relative position bias for each target and input, with the causal mask applied."""
        return np.exp(self.weights.distance_bias).take(self._distances) * self._causal

    def _classify(self, bufs: "_Room", output: np.ndarray) -> None:
        """Add the context projection to the hidden layer's token term, and compute unnormalised class probabilities."""
        hidden = bufs.hidden
        hidden += np.matmul(
            np.asfortranarray(self.weights.from_context),
            bufs.contexts.rows.T,
            out=bufs.from_context,
        )
        hidden += self.weights.hidden_bias
        np.maximum(
            hidden, _constant_vector(hidden.shape[1], 0, hidden.dtype), out=hidden
        )
        _exponentiate_in_place(_blocked_matmul(output, hidden, bufs.odds))


class _VectorBuffer:
    """A buffer of one vector per token, usable as `rows` or `columns`, with a per-window view of each layout."""

    def __init__(self, windows: np.ndarray):
        self.windows = windows
        self.rows = windows.reshape(-1, windows.shape[-1])
        self.columns = windows.reshape(windows.shape[-1], -1)
        self.column_windows = self.columns.T.reshape(windows.shape)


class _Room:
    """Preallocated scratch buffers, reused for every batch of `batch_size` windows."""

    def __init__(self, architecture: Architecture, dtype: np.dtype, batch_size: int):
        stride = architecture.stride
        width = architecture.width
        self._places = np.arange(batch_size * stride)
        self._factors = np.zeros((2, batch_size * stride), dtype)
        self._ones = np.ones((2, 2 * stride), dtype)
        vectors = (dtype, (batch_size, stride, width))
        scores = (dtype, (batch_size, stride, 2 * stride))
        hidden = (dtype, (architecture.hidden, batch_size * stride))
        length = (batch_size + 1) * stride
        embedded = (dtype, (batch_size, 2 * stride, width))
        indices = (np.intp, (batch_size, 2 * stride, width // 2))

        (unshared,) = _allocate_shared_buffers([vectors, vectors, vectors, hidden])
        self.tokens, self.queries, self.contexts, self.hidden = (
            *map(_VectorBuffer, unshared[:3]),
            unshared[3],
        )
        (self.attention,), (self.by_key,), (self.embedding_cells,) = (
            _allocate_shared_buffers([scores], [embedded], [indices])
        )
        (self.odds,), (self.from_context,), (self.by_score, grad_contexts) = (
            _allocate_shared_buffers(
                [(dtype, (architecture.classes, batch_size * stride))],
                [hidden],
                [scores, vectors],
            )
        )
        self.by_context = _VectorBuffer(grad_contexts)
        (self.embedded,), (self.stream, self.stream_columns) = _allocate_shared_buffers(
            [embedded], [(dtype, (length, width)), (dtype, (width, length))]
        )
        self.stream_keys = sliding_window_view(self.stream_columns.T, 2 * stride, 0)[
            ::stride
        ]
        self.stream_values = sliding_window_view(self.stream, 2 * stride, 0)[
            ::stride
        ].mT

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each token's value across its window's inputs, in `by_score`. A matmul is faster than broadcasting."""
        self._factors[0] = values.ravel()
        np.matmul(
            self._factors.T,
            self._ones,
            out=self.by_score.reshape(len(self._places), -1),
        )
        return self.by_score

    def cells_of(self, targets: np.ndarray) -> np.ndarray:
        """Return the flat index into `odds` of each token's target class."""
        return (
            np.multiply(targets.ravel(), len(self._places), dtype=np.intp)
            + self._places
        )


def _allocate_shared_buffers(*groups: list[tuple]) -> list[list[np.ndarray]]:
    """Allocate arrays for each group of ``(dtype, shape)`` specs, backed by one block of memory.

    Sharing the memory keeps it in the CPU cache, but only one group can be in use at a time. Each array is aligned to
    a cache line, where vector instructions are fastest.
    """
    line_offsets = [
        lengths_to_offsets(
            [-(-np.dtype(spec).itemsize // _CACHE_LINE_BYTES) for spec in group]
        )
        for group in groups
    ]
    memory = np.empty(
        (max(offsets[-1] for offsets in line_offsets) + 1) * _CACHE_LINE_BYTES, np.uint8
    )
    memory = memory[-memory.ctypes.data % _CACHE_LINE_BYTES :]
    return [
        [
            np.ndarray(shape, dtype, memory, offset * _CACHE_LINE_BYTES)
            for (dtype, shape), offset in zip(group, offsets)
        ]
        for group, offsets in zip(groups, line_offsets)
    ]


@lru_cache(maxsize=16)
def _constant_vector(length: int, value: float, dtype: np.dtype) -> np.ndarray:
    return np.full(length, value, dtype)


def _gather(table: np.ndarray, indices: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Write ``table[indices]`` to `out`. Clip mode stops NumPy from using an intermediate buffer."""
    return table.take(indices, 0, out, "clip")


def _attention_softmax(
    bufs: _Room, position_weights: np.ndarray, is_first: np.ndarray
) -> None:
    """Apply softmax to the attention scores in place, masking the first half of each text's first window."""
    attention = _exponentiate_in_place(bufs.attention)
    attention *= position_weights
    attention[is_first.nonzero()[0], :, : len(position_weights)] = 0
    attention *= bufs.spread(1 / _row_sums(attention))


def _exponentiate_in_place(logits: np.ndarray) -> np.ndarray:
    limit = _MAX_LOGIT * _UNIT
    rows = logits.reshape(len(logits), -1)
    if logits.min() < -limit:
        np.maximum(rows, _constant_vector(rows.shape[1], -limit, rows.dtype), out=rows)
    if logits.max() > limit:
        np.minimum(rows, _constant_vector(rows.shape[1], limit, rows.dtype), out=rows)
    return _POWER(logits, out=logits)


def _blocked_matmul(
    matrix: np.ndarray, columns: np.ndarray, out: np.ndarray, block_size: int = 512
) -> np.ndarray:
    """Compute ``matrix @ columns`` in blocks small enough for BLAS to multiply without copying them first."""
    for start in range(0, columns.shape[1], block_size):
        np.matmul(
            matrix,
            columns[:, start : start + block_size],
            out=out[:, start : start + block_size],
        )
    return out


def _view_as_complex(values: np.ndarray) -> np.ndarray:
    """Return a flat view of float pairs as complex numbers, which halves the number of steps in a scatter-add."""
    return values.ravel().view(np.result_type(values, 1j))


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along a short last axis using a matrix product, which is much faster than `sum`."""
    width = values.shape[-1]
    return (
        values.reshape(-1, width) @ _constant_vector(width, 1, values.dtype)
    ).reshape(*values.shape[:-1], 1)
