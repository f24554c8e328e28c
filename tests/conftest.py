import os
import tempfile

import pytest

from larkspur.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="larkspur-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd-rows copy)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test data sets")
    return root
