"""Score each arriving minute against an exponentially weighted baseline of normal traffic.

The model is the mean and covariance of the per-minute signals (volume and entropies) over the preceding minutes,
with weights that halve every `half_life` minutes of traffic. A minute's score is its Mahalanobis distance from
that model, so correlated increases in volume and entropy are not double-counted. The model uses event time,
not arrival order: late packets update their minute and all subsequent scores, and the result does not depend
on micro-batch boundaries.

The full history is summarised as decayed sums stored with each minute. New minutes are scored from the final sums of
the preceding trace, and a correction propagates forward until it decays below the precision of those sums.
"""

from bisect import bisect_left
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, sqrt, zeroifnull, zip_with
from pyspark.sql.types import StructType

from tracemill.functions.aggregates import sum_columns
from tracemill.operators.ordering import with_row_number
from tracemill.plans.detection.minutes import (
    MINUTE_KEY,
    SIGNALS,
    minute_counts,
    minute_signals,
)
from tracemill.sources.tables import Table
from tracemill.streaming.live_tables import LiveTable, TraceSummary, with_batch_id

HALF_LIFE = 60

# Minutes are summed in blocks of this many half-lives. Weights within a block cannot overflow a double, and
# contributions more than one block old fall below the floating-point precision of any sum.
_HALF_LIVES_PER_BLOCK = 128

_TRACES_PER_STEP = 250

# Scores are null until the model has this many minutes of history.
WARM_UP_MINUTES = 20

# Added to each variance so that a change in a previously constant signal does not produce an infinite score.
VARIANCE_FLOOR = 0.01

# Six normally distributed signals exceed this distance once in 10,000 minutes.
ALERT_THRESHOLD = 5.28

_SCORE_COLUMNS = "trace_id string, minute_sec long, packets long, score double, leading_signal string, alert boolean"

# Terms to sum, as tuples of signal indexes: the constant 1 (total weight), each signal, and each pairwise product.
_MOMENT_TERMS = [
    term
    for degree in range(3)
    for term in combinations_with_replacement(range(len(SIGNALS)), degree)
]


def score_minutes(signals: DataFrame, half_life: int = HALF_LIFE) -> DataFrame:
    """Return each minute's anomaly ``score``, its top contributor (``leading_signal``) and an ``alert`` flag."""
    return _score_incrementally(None, signals, half_life).drop("seen", "sums")


def _with_decayed_moments(
    previous_minute: Row | None, signals: DataFrame, half_life: int
) -> DataFrame:
    """Add exponentially decayed sums of `_MOMENT_TERMS` and a running minute count (``seen``).

    ``past`` holds the sums excluding the current minute, and ``sums`` holds the sums including it.
    """
    block_size = half_life * _HALF_LIVES_PER_BLOCK
    term_cols = [f"term_{index}" for index in range(len(_MOMENT_TERMS))]
    term_exprs = {
        name: F.expr(" * ".join(["1d", *(SIGNALS[i] for i in term)]))
        for name, term in zip(term_cols, _MOMENT_TERMS)
    }
    minutes = with_row_number(signals, [], *MINUTE_KEY).withColumns(term_exprs)
    if previous_minute:
        initial_sums = (
            lit(value).alias(name)
            for name, value in zip(term_cols, previous_minute.sums)
        )
        seed_df = signals.sparkSession.range(1).select(
            col("id").alias("position"), *initial_sums
        )
        minutes = minutes.unionByName(seed_df, allowMissingColumns=True)
    weight = F.pow(2, col("position") % block_size / half_life)
    minutes_with_block = minutes.withColumn(
        "block", F.expr(f"position div {block_size}")
    )
    block_sums = array(
        *(F.sum(col(name) * weight) * 0.5**_HALF_LIVES_PER_BLOCK for name in term_cols)
    )
    carryover_df = minutes_with_block.groupBy((col("block") + 1).alias("block")).agg(
        block_sums.alias("carried")
    )
    preceding_window = (
        Window.partitionBy("block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past_sums = (
        (
            zeroifnull(F.sum(col(name) * weight).over(preceding_window))
            + zeroifnull(col("carried")[index])
        )
        / weight
        for index, name in enumerate(term_cols)
    )
    return (
        minutes_with_block.join(carryover_df, "block", "left")
        .withColumns(
            {
                "past": array(*past_sums),
                "seen": col("position")
                + (previous_minute.seen if previous_minute else 0),
            }
        )
        .withColumn(
            "sums",
            zip_with(
                "past", array(*term_cols), lambda past_sum, current: past_sum + current
            ),
        )
        .filter("position > 0")
    )


def _score_incrementally(
    previous_minute: Row | None, signals: DataFrame, half_life: int
) -> DataFrame:
    """Score minutes, resuming from `previous_minute` if given, and keep the ``seen`` and ``sums`` state columns."""
    indexes = range(len(SIGNALS))
    moments = {
        term: f"if(seen > {WARM_UP_MINUTES}, past[{index}] / past[0], NULL)"
        for index, term in enumerate(_MOMENT_TERMS)
    }
    model_exprs = {f"mean_{i}": moments[i,] for i in indexes} | {
        f"cov_{i}_{j}": f"{moments[i, j]} - {moments[i,]} * {moments[j,]} + {VARIANCE_FLOOR if i == j else 0}d"
        for i in indexes
        for j in indexes[i:]
    }
    df = _with_decayed_moments(previous_minute, signals, half_life).withColumns(
        {name: F.expr(expr) for name, expr in model_exprs.items()}
    )
    df = df.withColumns(
        {f"gap_{i}": F.expr(f"{name} - mean_{i}") for i, name in enumerate(SIGNALS)}
    )

    # Gaussian elimination reduces each signal to its residual after regressing on the preceding signals.
    for k in indexes[:-1]:
        remaining_indexes = indexes[k + 1 :]
        updates = {f"gap_{i}": f"cov_{k}_{i} * gap_{k}" for i in remaining_indexes}
        updates |= {
            f"cov_{i}_{j}": f"cov_{k}_{i} * cov_{k}_{j}"
            for i in remaining_indexes
            for j in indexes[i:]
        }
        df = df.withColumns(
            {
                name: F.expr(f"{name} - {term} / cov_{k}_{k}")
                for name, term in updates.items()
            }
        )
    contributions = {
        name: f"gap_{i} * gap_{i} / cov_{i}_{i}" for i, name in enumerate(SIGNALS)
    }
    contribution_structs = ", ".join(
        f"struct({expr} AS surprise, '{name}' AS signal)"
        for name, expr in contributions.items()
    )
    return df.withColumn(
        "score", sqrt(F.expr(" + ".join(contributions.values())))
    ).selectExpr(
        *MINUTE_KEY,
        "packets",
        "score",
        f"if(score IS NULL, NULL, greatest({contribution_structs}).signal) AS leading_signal",
        f"coalesce(score > {ALERT_THRESHOLD}, false) AS alert",
        "seen",
        "sums",
    )


class _ScoredMinutes(TraceSummary):
    """Incrementally maintained per-minute signals and their anomaly ``scores``."""

    def __init__(self, feed: DataFrame, folder: str, half_life: int):
        detail_cols = ["property", "value"]
        super().__init__(
            feed,
            f"{folder}/signals",
            MINUTE_KEY,
            minute_counts,
            self._fold,
            minute_signals,
            detail_cols,
        )
        self.half_life = half_life
        schema = StructType.fromDDL(
            f"{_SCORE_COLUMNS}, seen long, sums array<double>, batch_id long"
        )
        self.scores = Table(feed.sparkSession, f"{folder}/result", schema, ["trace_id"])

    @staticmethod
    def _fold(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*MINUTE_KEY, "property", "value").agg(
            *sum_columns("packets", "bytes")
        )

    def update(
        self,
        trace_ids: list[str],
        partial_df: DataFrame,
        partial_row_count: int,
        batch_id: int,
    ) -> None:
        super().update(trace_ids, partial_df, partial_row_count, batch_id)
        all_trace_ids = self.result.sections()
        for offset in range(
            bisect_left(all_trace_ids, trace_ids[0]),
            len(all_trace_ids),
            _TRACES_PER_STEP,
        ):
            chunk_ids = all_trace_ids[offset : offset + _TRACES_PER_STEP]
            previous_minute = self._last_minute(all_trace_ids[:offset][-1:])
            old_last_minute = self._last_minute(chunk_ids[-1:])
            scores = _score_incrementally(
                previous_minute, self.result.read(chunk_ids), self.half_life
            )
            self.scores.replace_small(with_batch_id(scores, batch_id))
            # Sums written by a previous attempt of this batch do not prove that later traces are up to date.
            can_check_convergence = (
                chunk_ids[-1] > trace_ids[-1]
                and old_last_minute
                and old_last_minute.batch_id != batch_id
            )
            if can_check_convergence and np.allclose(
                self._last_minute(chunk_ids[-1:]).sums,
                old_last_minute.sums,
                rtol=1e-13,
                atol=1e-13,
            ):
                return

    def _last_minute(self, trace_ids: list[str]) -> Row | None:
        return self.scores.read(trace_ids).orderBy(desc("minute_sec")).first()


def track_anomaly_scores(
    feed: DataFrame,
    folder: str,
    interval: str | None = None,
    half_life: int = HALF_LIFE,
) -> LiveTable:
    """Maintain a table of the feed's per-minute anomaly scores, as computed by `score_minutes`."""
    scored_minutes = _ScoredMinutes(feed, folder, half_life)
    scores_table = Table(
        feed.sparkSession,
        scored_minutes.scores.path,
        StructType.fromDDL(_SCORE_COLUMNS),
        ["trace_id"],
    )
    return LiveTable(scored_minutes.maintain(interval).query, scores_table)
