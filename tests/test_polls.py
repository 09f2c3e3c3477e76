"""Polled responses that land only when they changed: equal to plain SQL over all answers, whatever their order."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from brute import forget_last_batch
from larkspur.plans import profiles as jobs
from larkspur.sources.files import read_layer, table_path
from larkspur.streaming.polls import POLL_CHANGES_SQL, PollLayout


def _by_sql(files):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW profile_responses AS FROM read_parquet('{files}')")
    return sorted(con.execute(POLL_CHANGES_SQL).fetchall(), key=repr)


def _answers(spark):
    """Made-up answers: runs across hours, a body that returns, ties, replays, failures and a URL without pause."""
    start = dt.datetime(2026, 3, 2)
    rows = []
    for url in ("u/1", "u/2", "U/1", None):
        for n in range(240):
            body = [None, "", "a", "b", "é", "\U0001f600"][(n // (1 if n > 200 else 37) + len(url or "")) % 6]
            rows.append((url, start + dt.timedelta(minutes=7 * n), 200 + n % 3, body))
    rows += [(url, at, status + 300, body) for url, at, status, body in rows[::5]]
    rows += [(url, at, 200, "￿" if n % 2 else "\U0001f600") for n, (url, at, _, _) in enumerate(rows[::7])]
    return spark.createDataFrame(rows, "request_url string, fetched_at timestamp, http_status int, body string")


@pytest.mark.parametrize("source", ["small", "odd", "made up"])
def test_changes_equal_sql_across_a_restart(spark, source, request, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "polls")
    table = _answers(spark) if source == "made up" else spark.read.parquet(
        table_path(request.getfixturevalue(source), jobs.RESPONSES))
    for first in (True, False):
        # Late answers fall between those that were there before.
        part = F.pmod(F.xxhash64("fetched_at", "http_status"), F.lit(2)) == int(first)
        table.where(part).write.mode("append").parquet(table_path(folder, jobs.RESPONSES))
        if not first:
            for name in ("answers", "bodies"):
                forget_last_batch(f"{root}/_checkpoints/{name}")
        found = jobs.poll_changes(spark, folder, root=root)
    rows = [tuple(r) for r in found.collect()]
    assert sorted(rows, key=repr) == _by_sql(f"{table_path(folder, jobs.RESPONSES)}/*.parquet")
    assert sum(r[-1] for r in rows) == table.count()
    bodies = read_layer(spark, PollLayout(root).bodies)
    assert bodies.count() == table.select("body").distinct().count()
