import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the sample corpus directory, preferring the variant with nulls and duplicates if it exists."""
    return str(data_root / ("odd" if (data_root / "odd").is_dir() else "sf0.01"))
