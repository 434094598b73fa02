import pytest

from tests.support import read_rows


@pytest.fixture(scope="session")
def documents(medium_dir):
    return read_rows(medium_dir, "documents")
