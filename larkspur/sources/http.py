"""HTTP JSON sources: a distributed fetch of a URL table, and an endless poll stream.

Requests run on executors (never in a driver loop).  Each response is kept
raw - URL, fetch time, status and body text - so landing is independent of
parsing and a bad body is quarantined later instead of failing the fetch.
``file:`` URLs work too, which is how landed payloads are replayed.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.sources.files import spread

# Code of this module runs in Python workers; ship it with the task so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def fetch(url: str, timeout: float = 10.0, retries: int = 2, backoff: float = 0.5) -> tuple[int | None, str | None]:
    """GETs one URL; returns (status, body text).  Server errors and timeouts are retried."""
    status, body = None, None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                body = resp.read().decode("utf-8", errors="replace")
                return status, body
        except urllib.error.HTTPError as err:
            status = err.code
            body = err.read().decode("utf-8", errors="replace") if err.fp else ""
            if status < 500 and status != 429:
                return status, body
        except (urllib.error.URLError, TimeoutError, OSError):
            status, body = None, None
        if attempt < retries:
            time.sleep(backoff * (2 ** attempt))
    return status, body


def _fetch_batches(timeout: float, retries: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url in batch["url"]:
                status, body = fetch(url, timeout, retries)
                out.append((url, dt.datetime.now(dt.timezone.utc), status, body))
            yield pd.DataFrame(out, columns=["request_url", "fetched_at", "http_status", "body"])

    return run


def http_json_fetch(urls: DataFrame, url_col: str = "url", partitions: int | None = None, timeout: float = 10.0,
                    retries: int = 2) -> DataFrame:
    """Fetches every URL of ``urls``, spread over ``partitions`` tasks; one response row each.

    Without ``partitions`` a URL table read by fewer tasks than cores is
    spread over all cores.  Repeated URLs are fetched repeatedly (each row is
    one request).
    """
    src = urls.select(F.col(url_col).cast("string").alias("url"))
    src = src.repartition(partitions) if partitions else spread(src)
    return src.mapInPandas(_fetch_batches(timeout, retries), RESPONSE_SCHEMA)


# ---------------------------------------------------------------------------
# Poll stream

try:
    from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
except ImportError:  # older Spark without Python data sources
    DataSource = DataSourceStreamReader = InputPartition = None


if DataSource is not None:

    class _PollPartition(InputPartition):
        def __init__(self, urls: list[str] | None, url_file: str | None, first_poll: int, polls: int, pause: float):
            self.urls, self.url_file = urls, url_file
            self.first_poll, self.polls, self.pause = first_poll, polls, pause

        def endpoints(self) -> list[str]:
            if self.url_file is None:
                return list(self.urls)
            import pyarrow.parquet as pq

            return [u for u in pq.read_table(self.url_file, columns=["url"]).column("url").to_pylist() if u]

    def _url_files(folder: str) -> list[str]:
        import pyarrow.fs as pafs

        fs, root = pafs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder)
        infos = fs.get_file_info(pafs.FileSelector(root, recursive=True))
        prefix = folder.split("://", 1)[0] + "://" if "://" in folder else ""
        return sorted(prefix + i.path for i in infos
                      if i.type == pafs.FileType.File and i.path.endswith(".parquet")
                      and not any(part.startswith(("_", ".")) for part in i.path.split("/")))

    class HttpPollStreamReader(DataSourceStreamReader):
        """Each micro-batch polls every URL ``polls_per_batch`` times.

        The offset is the clock in milliseconds and always rises, so a restart
        from a checkpoint goes on polling.
        One input partition per group of URLs spreads requests over executors.
        """

        def __init__(self, options: dict):
            self.urls = [u for u in options.get("urls", "").split(",") if u]
            self.url_table = options.get("urlTable")
            self.polls_per_batch = int(options.get("pollsPerBatch", "1"))
            self.pause = float(options.get("pauseSeconds", "0"))
            self.urls_per_partition = max(1, int(options.get("urlsPerPartition", "16")))

        def initialOffset(self) -> dict:
            return {"polls": 0}

        def latestOffset(self) -> dict:
            # Polling has no end: every trigger may make the next round of polls.
            self._latest = max(getattr(self, "_latest", 0) + 1, time.time_ns() // 1_000_000)
            return {"polls": self._latest}

        def partitions(self, start: dict, end: dict):
            first, last = int(start["polls"]), int(end["polls"])
            if last <= first:
                return []
            if self.url_table:
                # One partition per file of the endpoint table: URLs are read on executors.
                return [_PollPartition(None, f, first, self.polls_per_batch, self.pause) for f in _url_files(self.url_table)]
            step = self.urls_per_partition
            return [_PollPartition(self.urls[i:i + step], None, first, self.polls_per_batch, self.pause)
                    for i in range(0, len(self.urls), step)]

        def read(self, partition: _PollPartition):
            endpoints = partition.endpoints()
            for n in range(partition.polls):
                for url in endpoints:
                    status, body = fetch(url)
                    yield (url, dt.datetime.now(dt.timezone.utc), status, body)
                    if partition.pause:
                        time.sleep(partition.pause)

        def commit(self, end: dict) -> None:
            return None

    class HttpPollDataSource(DataSource):
        """``spark.readStream.format("http_poll").option("urls", "u1,u2")``: endless polling."""

        @classmethod
        def name(cls) -> str:
            return "http_poll"

        def schema(self) -> str:
            return "request_url string, fetched_at timestamp, http_status int, body string"

        def streamReader(self, schema) -> HttpPollStreamReader:
            return HttpPollStreamReader(self.options)


def http_poll_stream(spark: SparkSession, urls: list[str] | None = None, url_table: str | None = None,
                     polls_per_batch: int = 1, pause_seconds: float = 0.0, urls_per_partition: int = 16) -> DataFrame:
    """A stream whose micro-batches hold raw responses of polling the endpoints.

    Endpoints are a short list ``urls``, or ``url_table``, a folder of
    Parquet files with a ``url`` column, read by the executors (one input
    partition per file).  ``pause_seconds`` sleeps between requests (0 polls
    back to back); the trigger interval of the writing query paces batches.
    """
    if DataSource is None:
        raise RuntimeError("this Spark version has no Python data source API")
    spark.dataSource.register(HttpPollDataSource)
    reader = spark.readStream.format("http_poll")
    if url_table:
        reader = reader.option("urlTable", url_table)
    return (
        reader.option("urls", ",".join(urls or []))
        .option("pollsPerBatch", str(polls_per_batch))
        .option("pauseSeconds", str(pause_seconds))
        .option("urlsPerPartition", str(urls_per_partition))
        .load()
    )
