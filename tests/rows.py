"""Build small input tables. All repositories, searches and payloads in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starwake.sources.schemas import INPUT_TABLES
from tests import naive

TABLES = {table.name: table for table in INPUT_TABLES}


def day(day_of_year: float) -> datetime:
    """Return the timestamp for a day of 2024; day 1 is midnight on Monday, 1 January."""
    return datetime(2024, 1, 1) + timedelta(days=day_of_year - 1)


def make_repository(
    repo_id, name="repo", description=None, language="Go", stars=1, topic="DE"
) -> dict:
    row = {
        "repo_id": repo_id,
        "name": name,
        "description": description,
        "language": language,
        "stars": stars,
        "topic": topic,
    }
    return {**row, "fingerprint": naive.fingerprint(row)}


def staged(repo_id, loaded_at=day(1), **values) -> dict:
    return {**make_repository(repo_id, **values), "loaded_at": loaded_at}


def version(repo_id, start, end=None, **values) -> dict:
    validity = {"start_date": start, "end_date": end, "is_current": end is None}
    return {**make_repository(repo_id, **values), **validity}


def make_snapshot_version(repo_id, start, end=None, **values) -> dict:
    return {
        **staged(repo_id, start, **values),
        "dbt_valid_from": start,
        "dbt_valid_to": end,
    }


def make_star_history(repo_id, stars_by_day: dict[float, int]) -> list[dict]:
    start_dates = [day(day_of_year) for day_of_year in stars_by_day]
    return [
        version(repo_id, start, end, stars=stars)
        for start, end, stars in zip(
            start_dates, [*start_dates[1:], None], stars_by_day.values()
        )
    ]


def make_raw_row(
    run_ts, seq, payload, search="search", topic="DE", landed_at=None
) -> dict:
    return {
        "run_ts": run_ts,
        "seq": seq,
        "search_query": search,
        "topic": topic,
        "payload": payload,
        "landed_at": landed_at or run_ts,
    }


def make_hit(
    run_ts, seq, repo_id, search="search", landed_at=None, more=(), **values
) -> dict:
    repo = make_repository(repo_id, **values)
    fields = {
        "id": repo_id,
        **{name: repo[name] for name in ("name", "description", "language")},
        "stargazers_count": repo["stars"],
        **dict(more),
    }
    return make_raw_row(
        run_ts, seq, json.dumps(fields), search, repo["topic"], landed_at
    )


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name].schema))


def make_df(spark, table, rows: list[dict]):
    """Create a DataFrame from `rows` with the declared schema of `table`."""
    return spark.createDataFrame(to_arrow_table(table.name, rows), table.schema)


def write_tables(directory, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in `directory` and return the directory path."""
    for name, rows in tables.items():
        table_path = Path(directory, f"{name}.parquet")
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows), table_path / f"{uuid4().hex}.parquet"
        )
    return str(directory)


def read_rows(directory, name: str) -> list[dict]:
    return pq.read_table(Path(directory, f"{name}.parquet")).to_pylist()
