"""Queries that SQL can state, compared with their SQL run by DuckDB over the same tables."""

import datetime as dt

import duckdb
import pytest

from gamepulse import jobs
from gamepulse.oracles import SQL_QUERIES, statement

TABLES = ("raw_posts", "page_fetches", "catalog_lines", "blocked_urls")


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", [n for n in SQL_QUERIES if n != "approx_distinct_authors_monthly"])
def test_query_matches_sql(spark, data_dir, duck, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    cur = duck.execute(statement(name))
    cols = [d[0] for d in cur.description]
    expected = rows_of(cur.fetchall())
    got = rows_of(df.select(*cols).collect())
    assert len(got) == len(expected)
    assert got == expected
