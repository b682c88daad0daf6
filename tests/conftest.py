import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from linkedcare.session import build_session

    session = build_session("local[*]", app_name="linkedcare-tests", shuffle_partitions=8)
    yield session
    session.stop()
