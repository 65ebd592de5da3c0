"""Load validated rows into a table idempotently, so that each row is stored exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.session import cached
from quotelab.sources.store import Draft, Store

QUARANTINE = "quarantine"


def load_validated(df: DataFrame, draft: Draft, table: str, id_column: str) -> None:
    """Append new rows with status `ok` to the table and quarantine other new rows. `df` must be deduplicated.

    Duplicates share a timestamp, so only the date partitions and time range covered by the input are scanned.
    """
    with cached(df):
        valid_df, invalid_df = df.where("status = 'ok'"), df.where("status != 'ok'")
        if table in draft:
            days, min_ts_us, max_ts_us = valid_df.selectExpr(
                "collect_set(session_date)",
                "min(unix_micros(ts))",
                "max(unix_micros(ts))",
            ).first()
            in_range = F.col("ts").between(
                F.timestamp_micros(F.lit(min_ts_us)),
                F.timestamp_micros(F.lit(max_ts_us)),
            )
            existing_ids_df = (
                draft.read(table)
                .where(F.col("session_date").isin(days) & in_range)
                .select(id_column)
            )
            valid_df = valid_df.join(existing_ids_df, id_column, "left_anti").select(
                *df.columns
            )
            invalid_df = invalid_df.subtract(draft.read(QUARANTINE))
        draft.append(
            table,
            valid_df.hint("rebalance", "session_date"),
            partition_by=["session_date"],
        )
        draft.append(QUARANTINE, invalid_df)


def read_validated(store: Store, table: str) -> DataFrame:
    """Return all loaded rows: the union of the table and its quarantine."""
    return store.read(table).unionByName(store.read(QUARANTINE))
