import os
from pathlib import Path

import pytest

from quotelab.operators.series import SLICE_ROWS_CONF
from quotelab.session import get_session, create_small_df
from quotelab.sources import schemas
from tests.odd_tables import EdgeCaseTableGenerator, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries tasks once and uses a half-hour UTC offset to expose time zone dependence.

    As on a cluster, its Python workers can't import the package from the working directory. Series are split into
    small slices so that all tables except the handwritten ones exercise the code path for large inputs.
    """
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        SLICE_ROWS_CONF: "500",
        "spark.driver.memory": "4g",
    }
    session = get_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(seed=1).all()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame with an input table's schema from dicts; omitted columns are null."""
    return lambda name, rows: create_small_df(spark, rows, schemas.TABLES[name])
