import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tracemill.session import local_session

    return local_session("*", 8)


@pytest.fixture(scope="session")
def data_root():
    from oracle import data_root as root

    return root()
