import os

import pytest
import support


@pytest.fixture(scope="session")
def spark():
    s = support.make_spark(4)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(support.data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(support.data_dir(), "sf0.01")
