import os
import sys
from pathlib import Path

import pytest

HERE = Path(__file__).resolve().parent
sys.path.insert(0, str(HERE))
sys.path.insert(0, str(HERE.parent))


@pytest.fixture(scope="session")
def spark():
    from stopweave.session import build_session

    session = build_session("stopweave-tests", master="local[8]", shuffle_partitions=8)
    session.conf.set("spark.sql.session.timeZone", "UTC")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    base = Path(data_root)
    folder = base / request.param
    if not folder.exists():
        folder = base.parent / request.param
    return str(folder)
