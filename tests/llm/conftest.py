from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def documents_of(table) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda texts: table("doc_id BIGINT, text STRING", enumerate(texts))
