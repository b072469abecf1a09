import os

import pytest


@pytest.fixture(scope="session")
def large_data_dir(data_dir):
    """Return the sf0.1 sample directory, which has enough labels to evaluate a classifier."""
    return os.path.join(os.path.dirname(data_dir), "sf0.1")
