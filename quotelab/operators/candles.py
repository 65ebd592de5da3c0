"""Parse and deduplicate one-minute candles, compute their features, and expand them into ticks."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotelab.functions.clock import DAY, MINUTE
from quotelab.functions.documents import try_parse_json
from quotelab.functions.draws import RandomGenerator
from quotelab.functions.stats import rolling_window
from quotelab.functions.values import plain_count, plain_decimal
from quotelab.operators.series import Series
from quotelab.session import fan_out

CANDLE_KEY = ["symbol", "open_ts"]
CANDLES = Series(["symbol"], ["open_ts"], slice_width=DAY)

# The twelve fields of a candle, in the order in which the exchange sends them.
RESPONSE_FIELDS = """
    open_ms open_px high_px low_px close_px volume close_ms quote_volume trade_count taker_buy_base
    taker_buy_quote unused
""".split()
TIME_FIELDS = ["open_ms", "close_ms"]
NUMERIC_FIELDS = [
    name for name in RESPONSE_FIELDS if name not in (*TIME_FIELDS, "unused")
]

# Volatility is computed over 20 log returns and scaled to a day. A candle yields one tick per 100 units of volume.
RETURN_WINDOW = 20
DAILY_SCALE = math.sqrt(1_440)
VOLUME_PER_TICK = 100
TICKS_PER_CHUNK = 65_536


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `candles`, or null if it is not a JSON array of twelve-field arrays.

    Fields are parsed as strings, whether or not they were quoted. Both candle timestamps must be integers.
    """

    def is_valid_candle(fields: Column) -> Column:
        timestamps = [
            F.get(fields, RESPONSE_FIELDS.index(name)).try_cast("bigint")
            for name in TIME_FIELDS
        ]
        return (
            timestamps[0].isNotNull()
            & timestamps[1].isNotNull()
            & (F.size(fields) == len(RESPONSE_FIELDS))
        )

    parsed = responses.withColumn(
        "candles",
        F.try_variant_get(try_parse_json("body"), "$", "array<array<string>>"),
    )
    return parsed.withColumn(
        "candles", F.when(F.forall("candles", is_valid_candle), F.col("candles"))
    ).drop("body")


def unpack_responses(parsed: DataFrame) -> DataFrame:
    """Explode responses into one row per candle. `bar_id` is the position in the response, so later ones win ties."""
    next_start = F.expr("bigint(try_element_at(candles, -1)[0]) + 1 AS next_start_ms")
    candles = parsed.select("*", next_start).select(
        "*", F.posexplode("candles").alias("bar_id", "fields")
    )
    field_cols = {
        name: F.col("fields")[index] for index, name in enumerate(RESPONSE_FIELDS)
    }
    bigint_cols = {
        name: field_cols.get(name, F.col(name)).cast("bigint")
        for name in (*TIME_FIELDS, "bar_id")
    }
    return candles.withColumns(field_cols | bigint_cols).drop("candles", "fields")


def decode(raw_candles: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast raw candle fields to typed columns. Strings that aren't plain numbers become null."""
    numeric_cols = [
        (plain_count if name == "trade_count" else plain_decimal)(name).alias(name)
        for name in NUMERIC_FIELDS
    ]
    timestamp_cols = [
        F.timestamp_millis("open_ms").alias("open_ts"),
        F.timestamp_millis("close_ms").alias("close_ts"),
    ]
    return raw_candles.select(
        "symbol", *timestamp_cols, "fetched_at", "bar_id", *numeric_cols, *extra_cols
    )


def get_latest_candles(candles: DataFrame) -> DataFrame:
    """Deduplicate candles, keeping the most recently fetched row for each symbol and minute."""
    latest_row = F.expr("max_by(struct(*), struct(fetched_at, bar_id)) AS candle")
    return candles.groupBy(*CANDLE_KEY).agg(latest_row).select("candle.*")


def filter_new_or_updated(candles: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the candles that are not stored yet or are newer than the stored version."""
    is_stale = F.expr(
        "new.symbol = old.symbol AND new.open_ts = old.open_ts "
        "AND (old.fetched_at, old.bar_id) >= (new.fetched_at, new.bar_id)"
    )
    return candles.alias("new").join(existing.alias("old"), is_stale, "left_anti")


def features(candles: DataFrame) -> DataFrame:
    """Compute midprice, spread, returns and volatility from deduplicated candles, dropping incomplete rows."""

    def add_return_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = rolling_window(window, RETURN_WINDOW)
        is_full_window = F.count("log_ret").over(frame) == RETURN_WINDOW
        return (
            df.withColumn("previous", F.lag("close_px").over(window))
            .withColumn(
                "growth",
                F.expr("if(close_px > 0 AND previous > 0, close_px / previous, NULL)"),
            )
            .selectExpr("*", "growth - 1 AS ret", "ln(growth) AS log_ret")
            .withColumn(
                "volatility",
                F.when(
                    is_full_window, DAILY_SCALE * F.stddev_samp("log_ret").over(frame)
                ),
            )
        )

    return (
        CANDLES.rolling(candles, RETURN_WINDOW, add_return_features)
        .selectExpr(
            *CANDLE_KEY,
            "close_ts",
            *NUMERIC_FIELDS,
            "(high_px + low_px) / 2 AS midprice",
            "high_px - low_px AS spread",
            "try_divide(spread, midprice) AS spread_pct",
            "ret",
            "log_ret",
            "volatility",
        )
        .dropna()
    )


def expand_to_ticks(candle_features: DataFrame, seed: int = 42) -> DataFrame:
    """Expand each candle into evenly spaced ticks with randomly sampled prices, sizes and trades.

    Candles are split into chunks of bounded size, regardless of volume, and the chunks are distributed across tasks.
    """
    chunks = candle_features.withColumn(
        "ticks", F.expr(f"greatest(1, floor(volume / {VOLUME_PER_TICK}))")
    ).selectExpr(
        "*",
        "trade_count / ticks AS trade_rate",
        f"explode(sequence(0, ticks - 1, {TICKS_PER_CHUNK})) AS piece",
    )
    tick_no_expr = f"explode(sequence(piece, least(piece + {TICKS_PER_CHUNK}, ticks) - 1)) AS tick_no"
    ticks = fan_out(chunks, *CANDLE_KEY, "piece").selectExpr("*", tick_no_expr)
    rng = RandomGenerator(seed, "tick_key")
    quotes = ticks.withColumn(
        "tick_key", F.xxhash64(*CANDLE_KEY, "tick_no")
    ).withColumns(
        {
            "ts": F.expr(
                f"timestamp_micros(unix_micros(open_ts) + tick_no * {MINUTE} div ticks)"
            ),
            "midprice": F.col("midprice")
            + 0.1 * F.abs("spread") * rng.normal("midprice"),
            "bid_size": rng.uniform("bid_size", 10, 100),
            "ask_size": rng.uniform("ask_size", 10, 100),
            "trade_count": rng.poisson("trades", F.col("trade_rate")),
        }
    )

    def generate_trade(midprice: Column, index: Column) -> Column:
        trade_rng = RandomGenerator(seed, "tick_key", index)
        price = midprice + F.abs("spread") * trade_rng.uniform("price", -0.5, 0.5)
        return F.struct(
            trade_rng.uniform("size", 1, 10).alias("size"), price.alias("price")
        )

    trades = F.transform(
        F.array_repeat("midprice", F.col("trade_count")), generate_trade
    ).alias("trades")
    return quotes.select(
        *CANDLE_KEY,
        "tick_no",
        "ts",
        "midprice",
        "spread",
        "bid_size",
        "ask_size",
        trades,
        "volume",
        "volatility",
    )
