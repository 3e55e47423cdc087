"""Test every job and report on sample, edge-case and empty tables, against reference SQL if any."""

from __future__ import annotations

import pytest

from starwake.catalog import entry_points
from starwake.plain_sql import has_sql
from tests.compare import assert_matches_sql
from tests.parallel import run_checks_concurrently
from tests.plans import assert_scalable, spy_on_writes

ENTRY_POINTS = entry_points()


def check(spark, name: str, source: str) -> None:
    result_df = ENTRY_POINTS[name](spark, source)
    assert_scalable(result_df)
    if has_sql(name):
        assert_matches_sql(result_df, source, name)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_data, awkward_source, empty_source):
    """Run the selected cases concurrently, since each is too small to keep Spark busy."""
    sources = {
        "sample": str(sample_data / "sf0.01"),
        "awkward": awkward_source,
        "empty": empty_source,
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        spy_on_writes(monkeypatch, assert_scalable)
        yield from run_checks_concurrently(
            request,
            lambda name, tables: check(spark, name, sources[tables]),
            "name",
            "tables",
        )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_entry_point_is_scalable_and_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()
