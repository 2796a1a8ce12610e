import pytest
from pyspark.sql import functions as F

from tests.llm.samples import odd_texts, prose


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with a repeated row, a null id, and columns named as the operators name theirs."""
    rows = [(i, text, "x") for i, text in enumerate(odd_texts())] + [(5, prose(2, 300), "x"), (None, "lost id", "x")]
    named = spark.createDataFrame(rows, "doc_id long, text string, score string")
    return named.withColumn("bits", F.lit("own")).withColumn("n_words", F.lit("own")).withColumn("row", F.lit("own"))
