import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the path to sample tables large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
