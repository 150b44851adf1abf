import os
import tempfile

import pytest

from chirpscope.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    # Tests may run where no shared checkpoint folder is configured; name one then.
    scratch = tempfile.mkdtemp(prefix="chirpscope-tests-")
    session = build_session(master="local[8]", shuffle_partitions=8, app_name="chirpscope-tests",
                            checkpoint_dir_if_unset=scratch + "/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="chirpscope-run-")
