from tests.concurrency import early_start, pytest_collection_modifyitems
from tests.fixtures import empty_tables, folders, lake, odd_tables, spark

__all__ = [
    "early_start",
    "empty_tables",
    "folders",
    "lake",
    "odd_tables",
    "pytest_collection_modifyitems",
    "spark",
]
