"""Collect dataset metrics during a write, avoiding a second scan."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation

from quotelab.sources.store import Draft

log = logging.getLogger(__name__)


@contextmanager
def reported(
    rows: DataFrame, figures: Sequence[Column], draft: Draft
) -> Iterator[DataFrame]:
    """Yield an observed DataFrame to write exactly once, then log its metrics and save them in the `report` note."""
    observation = Observation()
    yield rows.observe(observation, *figures)
    draft.notes["report"] = {
        name: (
            value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value
        )
        for name, value in observation.get.items()
    }
    log.info(
        "wrote %s",
        ", ".join(f"{name}={value}" for name, value in draft.notes["report"].items()),
    )


def report_rejected(rejected_df: DataFrame, draft: Draft) -> None:
    """Overwrite the `rejected` dataset with the inputs that failed to load, and warn if there are any."""
    draft.replace("rejected", rejected_df)
    if count := draft.read("rejected").count():
        log.warning(
            "%d inputs could not be loaded; see the dataset rejected in %s",
            count,
            draft.folder.root,
        )
