"""Calibrate fill models per symbol and store the fitted parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators import calibration
from quotelab.operators.replay import quote_steps
from quotelab.session import scratch_path
from quotelab.sources import schemas
from quotelab.sources.store import Store, read_dataset
from quotelab.sources.tables import read_table, table_path


def _write_by_symbol(params_df: DataFrame, output: str, name: str) -> DataFrame:
    with Store(params_df.sparkSession, output).commit() as draft:
        draft.upsert(name, params_df, ["symbol"])
    return draft.read(name)


def calibrate_rows(
    replay: DataFrame, output: str, tick_size: float = 0.01
) -> DataFrame:
    """Fit the exponential fill model to a replay DataFrame and upsert the parameters into `calibration`."""
    curves = calibration.fit_rate_curves(
        calibration.fill_rates_by_distance(replay, tick_size)
    )
    return _write_by_symbol(curves, output, "calibration")


def calibrate_fill_model(
    spark: SparkSession,
    replay: str,
    output: str,
    symbol: str | None = None,
    tick_size: float = 0.01,
) -> DataFrame:
    """Fit the exponential fill model to replay data and upsert the parameters into `calibration` by symbol.

    `replay` is the output directory of a replay job or a plain Parquet path.
    """
    df = read_dataset(spark, replay, "replay")
    return calibrate_rows(
        df if symbol is None else df.where(F.col("symbol") == symbol), output, tick_size
    )


def learn_fill_model(spark: SparkSession, orders: str, output: str) -> DataFrame:
    """Fit the volatility-aware fill model to order outcomes and upsert the parameters into `fill_models` by symbol."""
    params_df = calibration.fit_fill_probability(
        spark.read.schema(schemas.ORDER_EVENTS).parquet(orders)
    )
    return _write_by_symbol(params_df, output, "fill_models")


def fill_rate_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rates used for calibration, by distance of the replayed best quotes from the midprice."""
    return calibration.fill_rates_by_distance(
        quote_steps(read_table(spark, data_dir, "quote_ticks"))
    )


def fill_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the exponential fill model to each symbol's replayed quotes."""
    return calibrate_rows(
        quote_steps(read_table(spark, data_dir, "quote_ticks")),
        scratch_path(spark, "calibration"),
    )


def fill_loglinear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's exponential fill curve by log-linear regression on its order outcomes."""
    return calibration.fit_log_linear(read_table(spark, data_dir, "order_events"))


def fill_probability_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's volatility-aware fill model to individual order outcomes."""
    return learn_fill_model(
        spark, table_path(data_dir, "order_events"), scratch_path(spark, "fill-models")
    )
