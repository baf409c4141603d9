"""Tests for the built-in reports, against their reference SQL and on empty tables."""

import inspect

import pytest

from tests.support import assert_matches_sql, rows, write_tables
from trendspark.plans.catalog import REPORTS
from trendspark.sources.tables import SCHEMAS

STATED_IN_SQL = {
    name: sql
    for name, report in REPORTS.items()
    if (sql := getattr(inspect.getmodule(report), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_report_matches_reference_sql(spark, sample_dir, capsys, name):
    result = REPORTS[name](spark, sample_dir)
    assert_matches_sql(result, STATED_IN_SQL[name], sample_dir)

    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_accepts_empty_tables(spark, empty_dir, name):
    expected = [(None, 0, 0)] if name == "vocabulary_size_approx" else []
    assert rows(REPORTS[name](spark, empty_dir)) == expected
