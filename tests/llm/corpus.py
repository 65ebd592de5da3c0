"""Small test corpora. All texts are synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.llm.queries import SQL_FOLDER
from quotelab.llm.tables import DOCUMENTS_SCHEMA
from quotelab.plans.statements import load_statement
from quotelab.session import create_small_df
from quotelab.sources.tables import table_path
from tests.comparison import assert_same_rows

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly".split(),
    "de": "sch ein ung ich ver be ge au keit ü ä ß tz en".split(),
    "ru": "ст но то на ен ов ни ра во ко ть ый".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row id part size shard slot code root label rate copies draw kept n_words failure_bits variant digest
    repeats sketch score spans seed sha1 payload position origin odd.name""".split()


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\r\n\v\f "),
    (1003, "one"),
    (1004, "Straße ÉCOLE 漢字 😀 ▁ \x00 \x1c\x85end\r\n"),
    (1005, generate_text(60_000, 1005)),
    (1006, "x" * 5000),
    (1007, "echo " * 3000),
    (1008, generate_text(50, 1008)),
    (1008, generate_text(50, 1008)),
    (1009, generate_text(50, 1009)),
    (1009, generate_text(50, 1010)),
    (None, generate_text(50, 1011)),
    (None, None),
    (-(2**62), generate_text(50, 1012)),
    (2**62 + 1, generate_text(50, 1012)),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples; the other columns are null."""
    df = create_small_df(
        spark,
        [dict(zip(("doc_id", "text", "lang"), row)) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    return df.repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def assert_matches_statement(
    actual: DataFrame, statement_name: str, data_dir: str
) -> None:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{table_path(data_dir, 'documents')}'"
    )
    expected = connection.sql(
        load_statement(statement_name, SQL_FOLDER)
    ).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), expected)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
