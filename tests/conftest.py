import os
import tempfile

import pytest

from panelcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="panelcast-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="panelcast-tests-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="panelcast-test-")


def rows(df, *cols):
    """Sorted tuples of the given columns (all columns by default)."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=sort_key)


def sort_key(row):
    return tuple((v is None, 0 if v is None else v) for v in row)
