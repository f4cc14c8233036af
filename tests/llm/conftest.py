"""Small corpus fixtures shared by the operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxfield.llm.lookups import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
)
from tests.support import create_df


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return edge-case documents with extra columns that clash with operator-internal names."""
    return create_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return create_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Join every lookup table as if it were too large to broadcast."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
