"""Test helpers for building synthetic text and small corpora."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from innledger.definitions import load_sql_definitions
from tests.support import assert_same_rows

_SYLLABLES = "ka lo mi nu pe ra so ti vu we ün é".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def table(spark, schema, rows):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_documents(spark, rows, clashing=()):
    """Build a (doc_id, text) DataFrame with an extra column for each name in ``clashing``."""
    docs = table(spark, "doc_id long, text string", rows)
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in clashing))


def assert_matches_sql_definition(df, data_dir, query_name):
    with duckdb.connect() as connection:
        for source in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {source} AS FROM '{data_dir}/{source}.parquet'"
            )
        expected = pa.table(
            connection.sql(load_sql_definitions("innledger.llm")[query_name])
        )
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*result.to_pydict().values()) for result in (actual, expected))
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
