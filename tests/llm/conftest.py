import pytest
from odd_texts import CLASHING, ODD_ROWS


@pytest.fixture(scope="session")
def odd_docs(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(ODD_ROWS, "doc_id long, text string, source string")
    return docs.withColumns({c: F.lit("own") for c in CLASHING})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
