"""Small document tables for the corpus operators."""

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    """Make a document table from texts (numbered from 0) or from whole rows."""

    def make(rows, partitions=3):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, SCHEMA).repartition(partitions)

    return make
