import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="kiln-test-ckpt-")
    session = (SparkSession.builder.master("local[4]").appName("kiln-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="kiln-test-")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "..", "odd") if not os.path.isdir(os.path.join(data_root(), "odd")) \
        else os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def normalise(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, normalise(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(df, con, sql):
    got = sorted(repr(tuple(normalise(x) for x in r)) for r in df.collect())
    exp = sorted(repr(tuple(normalise(x) for x in r)) for r in con.execute(sql).fetchall())
    return got, exp
