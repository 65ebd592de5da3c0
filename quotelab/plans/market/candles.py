"""Build the candle table, candle features, and synthetic ticks for instruments that only have candle data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.functions.clock import utc_date
from quotelab.operators import candles
from quotelab.operators.replay import profile_aggregates
from quotelab.session import materialize, scratch_path
from quotelab.sources import schemas
from quotelab.sources.reporting import report_rejected, reported
from quotelab.sources.store import Store, publish, read_dataset
from quotelab.sources.tables import table_path

RESPONSE_SCHEMA = "symbol string, fetched_at timestamp, body string"


def read_candles(
    spark: SparkSession,
    fetched: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read typed candles from Parquet or `ingest_responses` output, pushing the UTC date filter down to the scan."""

    def to_epoch_ms(day: date) -> int:
        return (day - date(1970, 1, 1)) // timedelta(milliseconds=1)

    df = read_dataset(spark, fetched, "fetched", schema=schemas.KLINE_BARS)
    if first_day is not None:
        df = df.where(F.col("open_ms") >= to_epoch_ms(first_day))
    if last_day is not None:
        df = df.where(F.col("open_ms") < to_epoch_ms(last_day + timedelta(days=1)))
    return candles.decode(df)


def ingest_responses(spark: SparkSession, responses: str, output: str) -> DataFrame:
    """Parse stored exchange responses into the `fetched` dataset, the input to the other candle jobs.

    `responses` is Parquet with `symbol`, `fetched_at` and a JSON `body`. Responses that aren't arrays of twelve-field
    arrays are listed in `rejected`. Candles are upserted by `symbol` and `fetched_at`. Returns all typed candles, each
    with its position in the response and the start time of the next request.
    """
    parsed = materialize(
        candles.parse_responses(spark.read.schema(RESPONSE_SCHEMA).parquet(responses)),
        "responses",
    )
    error = F.lit("it is not an array of twelve-field arrays").alias("error")
    with Store(spark, output).commit() as draft:
        draft.upsert(
            "fetched", candles.unpack_responses(parsed), ["symbol", "fetched_at"]
        )
        report_rejected(
            parsed.where("candles IS NULL").select("symbol", "fetched_at", error), draft
        )
    return candles.decode(draft.read("fetched"), "next_start_ms").selectExpr(
        "symbol",
        "fetched_at",
        "int(bar_id) AS candle_no",
        "open_ts",
        "close_ts",
        *candles.NUMERIC_FIELDS,
        "next_start_ms",
    )


def merge_candles(spark: SparkSession, fetched: str, output: str) -> DataFrame:
    """Upsert fetched candles into the `candles` dataset, with one commit per fetch date.

    A stored candle is only replaced by a newer version, so the merge is idempotent and batches can arrive out of order.
    """
    decoded = read_candles(spark, fetched)
    by_day = decoded.withColumn(
        "fetch_day", utc_date(F.unix_micros("fetched_at"))
    ).hint("rebalance", "fetch_day")
    batches = materialize(by_day, "candle-batches", "fetch_day")
    time_ranges = batches.groupBy("fetch_day").agg(
        F.min(F.unix_micros("open_ts")), F.max(F.unix_micros("open_ts"))
    )
    store = Store(spark, output)
    for day, min_open_us, max_open_us in sorted(time_ranges.collect()):
        batch = candles.get_latest_candles(
            batches.where(F.col("fetch_day") == day).drop("fetch_day")
        )
        if "candles" in store:
            overlap_filter = f"open_ts BETWEEN timestamp_micros({min_open_us}) AND timestamp_micros({max_open_us})"
            batch = candles.filter_new_or_updated(
                batch, store.history("candles").where(overlap_filter)
            )
        with store.commit() as draft:
            draft.upsert("candles", batch, candles.CANDLE_KEY)
    return store.read("candles") if "candles" in store else decoded


def build_candle_features(
    spark: SparkSession,
    fetched: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write candle features to the `features` dataset, optionally limited to a UTC date range."""
    df = candles.features(
        candles.get_latest_candles(read_candles(spark, fetched, first_day, last_day))
    )
    with Store(spark, output).commit() as draft, reported(
        df, profile_aggregates(time="open_ts"), draft
    ) as observed:
        draft.replace("features", observed)
    return draft.read("features")


def build_candle_ticks(
    spark: SparkSession, fetched: str, output: str, seed: int = 42
) -> DataFrame:
    """Expand candles into synthetic ticks in the `ticks` dataset. Higher-volume candles produce more ticks."""
    features_df = candles.features(
        candles.get_latest_candles(read_candles(spark, fetched))
    )
    return publish(candles.expand_to_ticks(features_df, seed), output, "ticks")


def kline_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed candle table, keeping the most recently fetched version of each one-minute candle."""
    return merge_candles(
        spark, table_path(data_dir, "kline_bars"), scratch_path(spark, "candles")
    ).drop("fetched_at")


def kline_feature_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candles with midprice, spread, returns and rolling volatility."""
    return build_candle_features(
        spark,
        table_path(data_dir, "kline_bars"),
        scratch_path(spark, "candle-features"),
    )


def kline_tick_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic quote ticks from candles."""
    return build_candle_ticks(
        spark, table_path(data_dir, "kline_bars"), scratch_path(spark, "candle-ticks")
    )
