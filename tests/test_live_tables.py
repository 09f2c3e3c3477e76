"""Tables kept up to date by streams: equal to a batch after a repeated micro-batch, and whole for readers at any time."""

import pytest
from pyspark.sql import functions as F

from brute import forget_last_batch
from larkspur.plans import quotes as quote_jobs
from larkspur.sources.files import table_path


def _halves(spark, source, folder, names, order):
    """Lands each table in two parts, calling code in between."""
    for first in (True, False):
        for name in names:
            table = spark.read.parquet(table_path(source, name))
            part = F.pmod(F.xxhash64(order), F.lit(2)) == int(first)
            table.where(part).write.mode("append").parquet(table_path(folder, name))
        yield first


@pytest.mark.parametrize("source", ["small", "odd"])
def test_topic_account_equals_brute_force(spark, source, request, tmp_path):
    source, folder, root = request.getfixturevalue(source), str(tmp_path / "tables"), str(tmp_path / "account")
    for first in _halves(spark, source, folder, ["quote_feed"], "offset"):
        if not first:
            forget_last_batch(f"{root}/_checkpoints/counts")
            forget_last_batch(f"{root}/_checkpoints/offsets")
        found = quote_jobs.topic_account(spark, folder, root=root)
    wanted, before = {}, {}
    feed = spark.read.parquet(table_path(source, "quote_feed")).select("topic", "partition", "offset", "timestamp").collect()
    for r in sorted(feed, key=lambda r: (r.partition, r.offset)):
        day = wanted.setdefault((r.topic, r.partition, r.timestamp.strftime("%Y-%m-%d")), [0, 0])
        day[0] += 1
        day[1] += max(0, r.offset - before.get(r.partition, r.offset - 1) - 1)
        before[r.partition] = r.offset
    rows = found.collect()
    assert {(r.topic, r.partition, r.Date): [r.messages, r.missing] for r in rows} == wanted and len(rows) == len(wanted)
    assert sum(r.unparsed for r in rows) == quote_jobs.unparsed_messages(spark, source).count()
    assert sum(r.quotes for r in rows) == quote_jobs.silver_batch(spark, source).count()
