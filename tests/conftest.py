import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

FEED_TABLES = ["feed_rows", "feed_batches", "load_targets", "load_log", "file_listing"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("batchwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="batchwise-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB over a data folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return ("null",) if v is None or v is pd.NaT else ("nan",)
    if isinstance(v, pd.Timestamp):
        return ("ts", v.tz_convert("UTC").tz_localize(None).value if v.tzinfo else v.value)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 2**53:
            return ("num", v)
        return ("num", v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("num", float(v))
    return ("v", v)


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=repr)


def spark_pdf(df) -> pd.DataFrame:
    """Collect a Spark frame with timestamps as UTC pandas timestamps."""
    pdf = df.toPandas()
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            pdf[f.name] = pd.to_datetime(pdf[f.name]).dt.tz_localize("UTC")
    return pdf


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return False


def _pair_close(extra, missing):
    """Drop pairs of leftover rows that agree up to floating-point rounding."""
    left = list(extra.elements())
    right = list(missing.elements())
    unmatched = []
    for row in left:
        hit = next((i for i, m in enumerate(right) if len(m) == len(row) and all(map(_close, row, m))), None)
        if hit is None:
            unmatched.append(row)
        else:
            right.pop(hit)
    from collections import Counter

    return Counter(unmatched), Counter(right)


def assert_same_rows(df, expected: pd.DataFrame, cols: list[str] | None = None):
    cols = cols or list(df.columns)
    got = rows_of(spark_pdf(df), cols)
    exp = rows_of(expected, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    from collections import Counter

    extra, missing = Counter(got) - Counter(exp), Counter(exp) - Counter(got)
    extra, missing = _pair_close(extra, missing)
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:2]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:2]}"
    )
