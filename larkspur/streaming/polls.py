"""Polled responses of which only changed bodies land.

Two streams follow the answers.  One keeps a small row for every answer, with a digest in
place of its body.  The other lands each distinct body once; Spark's own state of the digests
seen survives a restart.  The runs of equal answers are read off the small rows, so answers
that arrive late or are sent again fall into their right place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from larkspur.sinks.tables import append_stream
from larkspur.sources.files import read_layer

ANSWERS = "request_url string, fetched_at timestamp, http_status int, digest string"
BODIES = "digest string, body string"
_ANSWER = ["request_url", "fetched_at", "digest"]

#: The same result in plain SQL over a table ``profile_responses``.
POLL_CHANGES_SQL = """
WITH answers AS (
    SELECT request_url, CAST(fetched_at AS TIMESTAMP) AS fetched_at, body, min(http_status) AS http_status, count(*) AS polls
    FROM profile_responses GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 AND body IS NOT DISTINCT FROM lag(body) OVER w THEN 0 ELSE 1 END AS changed
    FROM answers WINDOW w AS (PARTITION BY request_url ORDER BY fetched_at, body NULLS FIRST)
), runs AS (
    SELECT *, sum(changed) OVER (PARTITION BY request_url ORDER BY fetched_at, body NULLS FIRST) AS run FROM marked
)
SELECT request_url, min(fetched_at) AS fetched_at, arg_min(http_status, fetched_at) AS http_status, min(body) AS body,
       max(fetched_at) AS last_seen, CAST(sum(polls) AS BIGINT) AS polls
FROM runs GROUP BY request_url, run
"""


@dataclass(frozen=True)
class PollLayout:
    """Folders of one deployment."""

    root: str

    @property
    def answers(self) -> str:
        return f"{self.root}/answers"

    @property
    def bodies(self) -> str:
        return f"{self.root}/bodies"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _digest():
    """A missing body, as of a failed request, has a digest of its own."""
    return F.coalesce(F.sha2("body", 256), F.lit("none")).alias("digest")


def start_bodies(responses: DataFrame, layout: PollLayout, available_now: bool = True,
                 interval: str | None = None) -> StreamingQuery:
    """Lands every distinct body once; the state holds a digest for each."""
    new = responses.select(_digest(), "body").dropDuplicates(["digest"])
    return append_stream(new, layout.bodies, layout.checkpoint("bodies"), available_now=available_now, interval=interval)


def start_answers(responses: DataFrame, layout: PollLayout, available_now: bool = True,
                  interval: str | None = None) -> StreamingQuery:
    """Keeps when each answer came and which body it had."""
    return append_stream(responses.select("request_url", "fetched_at", "http_status", _digest()), layout.answers,
                         layout.checkpoint("answers"), available_now=available_now, interval=interval)


def _in_order(answers: DataFrame, bodies: DataFrame) -> DataFrame:
    """``answers`` with ``place``, their order by body among different answers of one URL at one time.

    Such ties are rare; only their bodies are read.
    """
    # Structures compare equal where both hold NULL, unlike plain columns.
    answers = answers.withColumn("at", F.struct("request_url", "fetched_at"))
    tied = answers.groupBy("at").agg(F.count("*").alias("n")).where("n > 1")
    tied = answers.select("at", "digest").join(tied, "at", "left_semi").join(bodies, "digest")
    tied = tied.select("at", "digest", F.row_number().over(Window.partitionBy("at").orderBy("body")).alias("place"))
    return answers.join(tied, ["at", "digest"], "left").drop("at").withColumn("place", F.coalesce("place", F.lit(1)))


def _merged(rows: DataFrame, part: list[str], changed) -> DataFrame:
    """Neighbouring rows put together from one that ``changed`` to the next."""
    order = Window.partitionBy(*part).orderBy("first_seen", "place")
    marked = rows.withColumn("changed", changed(order))
    return marked.withColumn("run", F.sum("changed").over(order)).groupBy(*part, "run").agg(
        F.min(F.struct("first_seen", "place", "http_status")).alias("first"), F.max("last_seen").alias("last_seen"),
        F.min("digest").alias("digest"), F.sum("polls").alias("polls"),
    ).select(*part, "run", "first.*", "last_seen", "digest", "polls")


def changes(answers: DataFrame, bodies: DataFrame) -> DataFrame:
    """One row per longest run of successive answers of a URL with equal body.

    Runs are found within each hour first.  Only the first and last run of an hour can go
    on in another one, so a URL polled without pause never has all its answers sorted in one task.
    """
    once = answers.groupBy(*_ANSWER).agg(F.min("http_status").alias("http_status"), F.count("*").alias("polls"))
    rows = _in_order(once, bodies).withColumn("hour", F.date_trunc("hour", "fetched_at")).withColumns(
        {"first_seen": F.col("fetched_at"), "last_seen": F.col("fetched_at")})
    differs = lambda order: F.coalesce(F.lag("digest").over(order) != F.col("digest"), F.lit(True)).cast("int")
    hourly = _merged(rows, ["request_url", "hour"], differs)
    last = F.max("run").over(Window.partitionBy("request_url", "hour"))
    hourly = hourly.withColumn("edge", (F.col("run") == 1) | (F.col("run") == last)).withColumnRenamed("run", "nth")
    # The last run of an hour goes on in the first one of the next hour that has answers.
    goes_on = lambda order: F.when(F.col("nth") > 1, 1).otherwise(differs(order))
    columns = ["request_url", "first_seen", "http_status", "last_seen", "digest", "polls"]
    runs = hourly.where("NOT edge").select(columns).union(_merged(hourly.where("edge"), ["request_url"], goes_on).select(columns))
    return runs.join(bodies, "digest").select(
        "request_url", F.col("first_seen").alias("fetched_at"), "http_status", "body", "last_seen", "polls")


def stored_changes(spark: SparkSession, layout: PollLayout) -> DataFrame:
    """The runs over all answers that have arrived so far."""
    schema = lambda ddl: spark.createDataFrame([], ddl).schema
    return changes(read_layer(spark, layout.answers, schema(ANSWERS)), read_layer(spark, layout.bodies, schema(BODIES)))
