import os
import tempfile

import pytest

from sift.session import build_session


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", partitions=8, app="sift-tests")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def con(tables):
    from oracle import duck

    return duck(tables)


@pytest.fixture(scope="session")
def odd_con(odd_tables):
    from oracle import duck

    return duck(odd_tables)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sift-scratch-")
