"""Forecast a link's packet count one minute ahead."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tracemill.functions.traffic import MINUTE_US, time_bucket
from tracemill.operators.ordering import explode_trailing_windows
from tracemill.operators.properties import parse_packet_properties
from tracemill.plans.learning.training import (
    assemble_features,
    fit_and_reload,
    assign_holdout,
)
from tracemill.sources.scratch import materialize, save, new_scratch_path
from tracemill.sources.tables import read_packets

# A minute is forecast only if each of the previous LAGS minutes has packets; its level uses a longer trailing window.
LAGS = 3
LEVEL_MINUTES = 15


def build_lag_features(packets: DataFrame) -> DataFrame:
    """Return ``packets``, ``lag_1`` to ``lag_3`` and ``level`` (trailing mean log count) per forecastable minute."""
    timestamped_packets = parse_packet_properties(packets, required=["time_us"])
    minute_counts = timestamped_packets.groupBy(
        "trace_id", time_bucket(MINUTE_US).alias("position")
    ).count()
    count_columns = ["packets", *(f"lag_{lag}" for lag in range(1, LAGS + 1))]
    return (
        explode_trailing_windows(minute_counts, LEVEL_MINUTES)
        .groupBy("trace_id", (col("position") * 60).alias("minute_sec"))
        .agg(
            *(
                expr(f"max(count) FILTER (WHERE age = {lag}) AS {name}")
                for lag, name in enumerate(count_columns)
            ),
            expr("avg(log1p(count)) FILTER (WHERE age > 0) AS level"),
        )
        .dropna(subset=count_columns)
    )


def forecast_holdout_traces(packets: DataFrame, output_dir: str) -> DataFrame:
    """Fit an autoregressive model on two thirds of the traces and ``forecast`` the minutes of the held-out third.

    Log counts are centred on the recent level, so one model fits both low- and high-volume traces. Writes the
    ``model`` and ``errors``, the mean squared log errors of the model and of a naive previous-minute baseline.
    """
    lag_features = materialize(
        build_lag_features(packets).join(assign_holdout(packets), "trace_id"),
        "histories",
    )
    centred_lags = assemble_features(
        [f"log1p(lag_{lag}) - level" for lag in range(1, LAGS + 1)]
    )
    dataset = lag_features.select(
        "*", centred_lags, expr("log1p(packets) - level AS label")
    )
    regression = LinearRegression(solver="normal", regParam=1e-3)
    model = fit_and_reload(
        regression, dataset.filter(~col("held_out")), f"{output_dir}/model"
    )

    test_df = dataset.filter("held_out")
    predictions = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", lit(0.0))
    )
    forecast_expr = "greatest(expm1(level + prediction), 0) AS forecast"
    forecasts = predictions.selectExpr(
        "trace_id", "minute_sec", "packets", "lag_1 AS previous_packets", forecast_expr
    )
    prediction_columns = ("forecast", "previous_packets")
    error_exprs = (
        f"avg(pow(log1p({name}) - log1p(packets), 2)) AS {name}_error"
        for name in prediction_columns
    )
    save(forecasts.selectExpr(*error_exprs), f"{output_dir}/errors")
    return forecasts


def forecast_minute_packets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast per-minute packet counts for the held-out traces."""
    packets = read_packets(spark, data_dir)
    return forecast_holdout_traces(
        packets, output_dir or new_scratch_path(spark, "forecast")
    )
