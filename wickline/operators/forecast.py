"""Forecast a symbol's next move (absolute log return) from its earlier bars.

To capture volatility clustering, the model is a linear combination of the mean move over several
horizons, following Corsi, "A Simple Approximate Long-Memory Model of Realized Volatility" (2009).
A jump is usually a bad close that reverts in the next bar, so jumps are excluded from the means and
modelled as a separate feature.
"""

from functools import reduce
from operator import add

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lag,
    least,
    lit,
    log,
    sqrt,
    when,
)

from wickline.functions.clock import HOUR_S, seconds_between
from wickline.operators.indicators import closes, symbol_window
from wickline.scratch import materialize

MOVE_CAP = 0.1
JUMP_THRESHOLD = 0.3
HORIZONS = (3, 12, 48)
FEATURES = (
    *(f"mean_{horizon}" for horizon in HORIZONS),
    "mean_ever",
    "is_new",
    "after_jump",
)


def move_features(ticks: DataFrame, width_s: int = HOUR_S) -> DataFrame:
    """Return each ``actual`` move between adjacent bars, with features from earlier bars only."""
    window = symbol_window()

    def abs_log_return(lag_bars: int) -> Column:
        return F.abs(log(col("close") / lag("close", lag_bars).over(window)))

    def trailing_mean(frame_start: int) -> Column:
        return avg("calm_move").over(window.rowsBetween(frame_start, -1))

    move, steps = col("move"), col("steps")
    move_per_bar = least(move / sqrt(steps), lit(MOVE_CAP))
    return (
        closes(ticks, width_s)
        .withColumns(
            {
                "move": abs_log_return(1),
                "steps": seconds_between(lag("timestamp").over(window), "timestamp")
                / width_s,
                "jumped_away": least(abs_log_return(1), abs_log_return(2))
                >= JUMP_THRESHOLD,
            }
        )
        .withColumn("calm_move", when(move < JUMP_THRESHOLD, move_per_bar))
        .select(
            "symbol",
            "timestamp",
            "steps",
            least(move, lit(MOVE_CAP)).alias("actual"),
            *(trailing_mean(-horizon).alias(f"mean_{horizon}") for horizon in HORIZONS),
            trailing_mean(Window.unboundedPreceding).alias("mean_ever"),
            lag("jumped_away").over(window).cast("double").alias("after_jump"),
        )
        .filter(steps == 1)
        .withColumn("is_new", col("mean_ever").isNull().cast("double"))
        .fillna(0.0, subset=list(FEATURES))
        .drop("steps")
    )


def fit_forecast(training_data: DataFrame) -> Column:
    """Fit the model on ``move_features`` rows and return a column expression that scores such rows.

    If the training data is empty, fall back to the symbol's historical mean move.
    """
    if training_data.isEmpty():
        return col("mean_ever")
    examples = training_data.select(
        array_to_vector(array(*FEATURES)).alias("features"), "actual"
    )
    model = LinearRegression(labelCol="actual", solver="normal", regParam=1e-4).fit(
        examples
    )
    terms = (
        float(weight) * col(name) for weight, name in zip(model.coefficients, FEATURES)
    )
    return greatest(lit(0.0), least(reduce(add, terms, model.intercept), lit(MOVE_CAP)))


def forecast_moves(
    ticks: DataFrame, cutoff: Column, width_s: int = HOUR_S
) -> DataFrame:
    """Train on moves timestamped before ``cutoff`` and return a ``forecast`` for the rest."""
    moves = materialize(move_features(ticks, width_s))
    forecast = fit_forecast(moves.filter(col("timestamp") < cutoff))
    return moves.filter(col("timestamp") >= cutoff).select(
        "symbol", "timestamp", "actual", forecast.alias("forecast")
    )
