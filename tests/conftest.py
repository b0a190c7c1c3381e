import math
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("voltaic-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="voltaic-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="voltaic-test-")


def normalize(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got, expected, ordered: bool = False, rel: float = 1e-9):
    g = [tuple(normalize(x) for x in r) for r in got]
    e = [tuple(normalize(x) for x in r) for r in expected]
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    if not ordered:
        g, e = sorted(g, key=sort_key), sorted(e, key=sort_key)
    for i, (a, b) in enumerate(zip(g, e)):
        assert len(a) == len(b), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(a, b)):
            assert close(x, y, rel=rel), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{b}"
