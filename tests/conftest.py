import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from hinterland.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.sql.warehouse.dir": warehouse},
    )
    session.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
    yield session
    session.stop()
