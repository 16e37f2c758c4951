"""Compare every bundled job and report that has an exact result with its reference SQL."""

import pytest

from cupel.bundled import REPORTS
from cupel.definitions import load_definitions
from tests.support import assert_matches_sql, data_folder

DEFINITIONS = load_definitions()


@pytest.mark.parametrize("name", sorted(REPORTS.keys() & DEFINITIONS.keys()))
def test_matches_reference_sql_on_typical_edge_case_and_empty_tables(
    spark, odd_tables, empty_tables, name
):
    folders = [data_folder("sf0.001"), odd_tables, empty_tables]
    assert_matches_sql(spark, REPORTS[name], DEFINITIONS[name], folders)
