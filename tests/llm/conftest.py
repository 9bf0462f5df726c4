import os
from collections import Counter

import duckdb
import pytest
from tokenizers import Tokenizer

from perfdelta.llm.tokenization import Vocabulary
from perfdelta.settings import BROADCAST_ROWS_CONF, ROWS_PER_TASK_CONF
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(make_documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a function that encodes a whole text into token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def as_if_large(spark):
    """Simulate a large dataset by disabling broadcasts and lowering the rows-per-task limit."""
    settings = {
        BROADCAST_ROWS_CONF: "0",
        ROWS_PER_TASK_CONF: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_sql(sample):
    """Return a function that runs DuckDB SQL on the sample corpus and returns column names and a row multiset."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(os.path.join(sample, f"{name}.parquet")).create_view(
            name
        )

    def run_query(sql):
        result = connection.sql(sql)
        return result.columns, Counter(result.fetchall())

    return run_query
