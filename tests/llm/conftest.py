import pytest


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the path to a sample dataset of 1,000 documents, their labels and some embeddings."""
    return str(data_dir / "sf0.01")
