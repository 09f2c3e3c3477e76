"""Connectors that cannot reach a service here: options, file URLs, landed topics."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from larkspur.operators.producer import publish_landing, quote_messages
from larkspur.sinks.tables import run_to_end
from larkspur.sources import http, kafka


def test_kafka_options_with_credentials():
    # Made-up credentials for the test.
    opts = kafka.source_options("broker:9092", "quotes", username="user", password="made-up-secret")
    assert opts["subscribe"] == "quotes" and opts["startingOffsets"] == "latest"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert kafka.PLAIN_LOGIN_MODULE in opts["kafka.sasl.jaas.config"]
    assert opts["failOnDataLoss"] == "true"
    assert "kafka.security.protocol" not in kafka.source_options("b:1", "t")


def test_landed_topic_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    quotes = spark.createDataFrame([("Acme Ltd (ACM.X)", 1.5, 0.1, "+1%", "2024-01-02 10:00:00")],
                                   "stock_name string, price double, change double, percent string, produced_at string")
    publish_landing(quote_messages(quotes.withColumn("produced_at", F.col("produced_at").cast("timestamp"))), folder, "t1")
    publish_landing(quote_messages(quotes.withColumn("produced_at", F.col("produced_at").cast("timestamp"))), folder, "t2")
    rows = kafka.landed_messages(spark, folder, "t1").collect()
    assert len(rows) == 1 and json.loads(rows[0].value)["stock_name"] == "Acme Ltd (ACM.X)"


def _files(n):
    folder = tempfile.mkdtemp(prefix="endpoints-")
    urls = []
    for i in range(n):
        path = os.path.join(folder, f"{i}.json")
        with open(path, "w") as fh:
            fh.write(json.dumps({"n": i}))
        urls.append("file://" + path)
    return urls


def test_http_fetch_spreads_over_tasks(spark):
    urls = _files(12) + ["file:///no/such/file.json"]
    got = http.http_json_fetch(spark.createDataFrame([(u,) for u in urls], "url string"), partitions=4).collect()
    bodies = {r.request_url: r.body for r in got}
    assert len(got) == 13 and bodies["file:///no/such/file.json"] is None
    assert json.loads(bodies[urls[3]]) == {"n": 3}


def test_http_poll_stream_lands_each_poll(spark):
    urls = _files(5)
    out = tempfile.mkdtemp(prefix="poll-")
    stream = http.http_poll_stream(spark, urls, polls_per_batch=2)
    q = (stream.writeStream.format("parquet").option("checkpointLocation", out + "/_cp")
         .trigger(availableNow=True).start(out + "/data"))
    run_to_end(q)
    landed = spark.read.parquet(out + "/data").collect()
    assert len(landed) == 10 and {r.request_url for r in landed} == set(urls)
