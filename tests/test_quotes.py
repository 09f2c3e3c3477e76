"""Quote flow: parsing edge cases, windows, reports, stream equals batch."""

import datetime as dt
import re

from pyspark.sql import functions as F

from brute import as_number, as_text, parse_object, rows
from larkspur.operators import quotes as q
from larkspur.plans import quotes as pq
from larkspur.sources.files import table_path

UTC = dt.timezone.utc


def _bronze(spark, values, ts="2024-01-02 10:00:00"):
    data = [(v, dt.datetime.fromisoformat(ts)) for v in values]
    return spark.createDataFrame(data, "value string, confluent_timestamp timestamp")


def _silver(spark, values):
    return q.quote_silver(_bronze(spark, values)).collect()


def test_payload_cases(spark):
    good = '{"stock_name": "Acme Ltd (ACM.X)", "Indian_Market_Price": 612.35, "market_details": [{"marketchange": 3.5, "marketchangepercent": "+0.28%", "data_produced_timestamp": 1.0}]}'
    assert [(r.Company_Name, r.Symbol, r.Indian_Market_Price, r.Market_Price_Change, r.Market_ChangePercent)
            for r in _silver(spark, [good])] == [("Acme Ltd", "ACM.X", 612.35, 3.5, "+0.28%")]
    single = good.replace('"', "'")
    assert len(_silver(spark, [single])) == 1
    # Python repr holding None, cut-off text, NULL value and non-objects give nothing.
    assert _silver(spark, [single.replace("612.35", "None")]) == []
    assert _silver(spark, [good.replace('"marketchangepercent": "+0.28%"', '"marketchangepercent": None')]) == []
    assert _silver(spark, [good[:60], None, "[1, 2]", "", "{}"]) == []
    # A None after the details still voids the whole message.
    tail_none = good[:-1] + ', "extra": None}'
    assert _silver(spark, [tail_none]) == []
    assert _silver(spark, [good.replace('[{"marketchange"', '[] , "x": [{"marketchange"')]) == []


def test_details_and_types(spark):
    two = '{"stock_name": "Acme (East) Ltd (ACM.X)", "Indian_Market_Price": "N/A", "market_details": [{"marketchange": 1}, {"marketchange": "x"}]}'
    out = _silver(spark, [two])
    assert len(out) == 2
    assert {(r.Company_Name, r.Symbol) for r in out} == {("Acme (East) Ltd", "ACM.X")}
    assert all(r.Indian_Market_Price is None for r in out)
    assert sorted((r.Market_Price_Change for r in out), key=repr) == [1.0, None]
    lower = '{"stock_name": "Acme", "indian_market_price": 5, "market_details": [{"marketchange": 1}], "new": 1}'
    (r,) = _silver(spark, [lower])
    assert (r.Company_Name, r.Symbol, r.Indian_Market_Price) == ("", "", None)
    nameless = '{"stock_name": null, "Indian_Market_Price": 5, "market_details": [{"marketchange": 1}]}'
    (r,) = _silver(spark, [nameless])
    assert (r.Company_Name, r.Symbol) == (None, None)


def test_prices_spelled_as_no_number_are_null(spark):
    msg = '{"stock_name": "Acme (ACM.X)", "Indian_Market_Price": "%s", "market_details": [{"marketchange": "%s"}]}'
    rows = _silver(spark, [msg % (t, t) for t in ("NaN", "Infinity", "-Infinity")])
    assert [(r.Indian_Market_Price, r.Market_Price_Change) for r in rows] == [(None, None)] * 3


def test_window_boundaries_and_late_row(spark):
    msg = '{{"stock_name": "Acme Ltd (ACM.X)", "Indian_Market_Price": {p}, "market_details": [{{"marketchange": 0}}]}}'
    quotes = [("10:00:00", 100.5), ("10:00:59.999", 101.25), ("10:01:00", 99.0), ("10:00:30", 105.0)]
    bronze = spark.createDataFrame(
        [(msg.format(p=p), dt.datetime.fromisoformat(f"2024-01-02 {t}")) for t, p in quotes],
        "value string, confluent_timestamp timestamp")
    gold = q.time_report(q.window_max_price(q.quote_silver(bronze))).collect()
    assert [tuple(r) for r in gold] == [("ACM.X", "Jan-02 10:01", 105.0), ("ACM.X", "Jan-02 10:02", 99.0)]


def _py_value(raw, kind):
    return as_number(raw) if kind == "num" else as_text(raw)


def _py_silver(value, ts):
    obj = parse_object(value)
    if obj is None or not isinstance(obj.get("market_details"), list):
        return []
    name = _py_value(obj.get("stock_name"), "str")
    out = []
    for d in obj["market_details"]:
        d = d if isinstance(d, dict) else {}
        company = ticker = None
        if name is not None:
            m1, m2 = re.search(r"^(.*) \([^()]*\)$", name, re.S), re.search(r"\(([^()]*)\)$", name)
            company, ticker = (m1.group(1) if m1 else ""), (m2.group(1) if m2 else "")
        out.append((company, ticker, _py_value(obj.get("Indian_Market_Price"), "num"),
                    _py_value(d.get("marketchange"), "num"), _py_value(d.get("marketchangepercent"), "str"), ts))
    return out


def test_silver_matches_brute_force_on_odd_feed(spark, odd):
    feed = spark.read.parquet(table_path(odd, "quote_feed"))
    expected = []
    for r in feed.select(F.col("value").cast("string").alias("v"), "timestamp").collect():
        expected += _py_silver(r.v, r.timestamp)
    got = q.quote_silver(q.decode_messages(feed)).select(
        "Company_Name", "Symbol", "Indian_Market_Price", "Market_Price_Change", "Market_ChangePercent",
        "confluent_timestamp").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_unparsed_and_silver_cover_every_message(spark, odd):
    feed = spark.read.parquet(table_path(odd, "quote_feed"))
    unparsed = q.unparsed_messages(feed)
    lost = {(r.partition, r.offset) for r in unparsed.collect()}
    for r in feed.select("partition", "offset", F.col("value").cast("string").alias("v"), "timestamp").collect():
        assert ((r.partition, r.offset) in lost) == (len(_py_silver(r.v, r.timestamp)) == 0)


def test_stream_layers_equal_batch(spark, small):
    stored = pq.stream_layers(spark, small)
    batch = pq.gold_batch(spark, small)
    assert stored.count() == batch.count()
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0


def test_single_job_and_global_view_equal_batch(spark, small):
    batch = pq.gold_batch(spark, small)
    for job in (pq.single_job, pq.silver_global_view):
        got = job(spark, small)
        assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_single_job_keeps_its_result_with_the_executors(spark, small):
    stored = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    before = stored()
    got = pq.single_job(spark, small)
    assert stored() - before
    assert got.count() == pq.gold_batch(spark, small).count()


def test_silver_stream_equals_batch(spark, small):
    stored = pq.silver_stream(spark, small)
    batch = pq.silver_batch(spark, small)
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0


def test_bronze_keeps_every_message(spark, small):
    feed = spark.read.parquet(table_path(small, "quote_feed"))
    bronze = pq.bronze_ingest(spark, small)
    assert bronze.count() == feed.count()
    assert bronze.where(F.col("value").isNull()).count() == feed.where(F.col("value").isNull()).count()


def test_regroup_report(spark):
    gold = spark.createDataFrame([
        ("A", dt.datetime(2025, 3, 2, 10, 0), dt.datetime(2025, 3, 2, 10, 1), 5.0),
        ("A", dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 10, 1), 7.0),
        (None, dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 10, 1), 1.0),
        ("B", dt.datetime(2026, 2, 2, 9, 0), dt.datetime(2026, 2, 2, 9, 1), None),
    ], "Symbol string, s timestamp, e timestamp, max_price double").select(
        "Symbol", F.struct(F.col("s").alias("start"), F.col("e").alias("end")).alias("window"), "max_price")
    out = [tuple(r) for r in q.regroup_report(gold).collect()]
    # Ordered by each pair's earliest window end: the merged A pair starts in 2025.
    assert out == [("Mar-02 10:01", "A", 7.0, 2), ("Feb-02 09:01", "B", None, 1), ("Mar-02 10:01", None, 1.0, 0)]


def test_time_report_orders_by_time_not_label(spark):
    gold = spark.createDataFrame([
        ("A", dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 1, 0, 1), 2.0),
        ("B", dt.datetime(2026, 1, 31), dt.datetime(2026, 1, 31, 0, 1), 9.0),
        ("C", dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 1, 0, 1), None),
    ], "Symbol string, s timestamp, e timestamp, max_price double").select(
        "Symbol", F.struct(F.col("s").alias("start"), F.col("e").alias("end")).alias("window"), "max_price")
    assert [r.symbol for r in q.time_report(gold).collect()] == ["B", "C", "A"]


def test_window_by_size_aligns_to_epoch(spark, small):
    hourly = pq.window_max_by_size(spark, small, "1 hour")
    starts = hourly.select(F.unix_seconds(F.col("window.start")) % 3600).distinct().collect()
    assert [tuple(r) for r in starts] == [(0,)]
    silver = pq.silver_batch(spark, small).withColumn("h", F.date_trunc("hour", "confluent_timestamp"))
    expected = silver.groupBy("Symbol", "h").agg(F.max("Indian_Market_Price").alias("m"))
    assert rows(hourly, "Symbol", "window.start", "max_price") == rows(expected)


def test_symbol_slices_publish_views(spark, small):
    out = pq.symbol_slices(spark, small, ["VLRN.NS", "NOPE.NS"], view_prefix="slice")
    silver = pq.silver_batch(spark, small)
    assert out.count() == silver.where(F.col("Symbol") == "VLRN.NS").count() > 0
    assert spark.table(q.view_name("slice", "NOPE.NS")).count() == 0
    assert spark.table(q.view_name("slice", "VLRN.NS")).count() == out.count()


def test_watermark_drops_nothing_in_time(spark, small):
    closed = pq.watermarked_gold(spark, small, delay="10 minutes")
    full = pq.gold_batch(spark, small)
    # Every emitted window is a final window of the full aggregate, or lost late rows lowered it.
    assert 0 < closed.count() <= full.count()


def test_resent_messages_match_brute_force(spark, odd):
    feed = spark.read.parquet(table_path(odd, "quote_feed"))
    seen, expected = {}, set()
    rows = feed.where(F.col("value").isNotNull()).select("key", "value", "timestamp", "partition", "offset").collect()
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        k = (r.key, r.value)
        if k in seen:
            expected.add((r.partition, r.offset, seen[k]))
        seen[k] = seen.get(k, 0) + 1
    got = {(r.partition, r.offset, r.copy) for r in q.resent_messages(feed).collect()}
    assert got == expected and got


def test_watermark_drops_late_rows_and_emits_closed_windows(spark):
    import tempfile

    from larkspur.sinks.tables import run_to_end
    from larkspur.sources.files import file_stream
    from larkspur.streaming.quotes import start_watermarked_gold

    root = tempfile.mkdtemp(prefix="wm-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    msg = '{{"stock_name": "Acme Ltd (ACM.X)", "Indian_Market_Price": {p}, "market_details": [{{"marketchange": 0}}]}}'

    def land(rows):
        data = [(msg.format(p=p), dt.datetime.fromisoformat(f"2024-01-02 {t}")) for t, p in rows]
        spark.createDataFrame(data, "value string, confluent_timestamp timestamp").coalesce(1).write.mode(
            "append").parquet(root + "/bronze")

    def run():
        bronze = file_stream(spark, root + "/bronze", q.BRONZE_SCHEMA, max_files_per_trigger=1)
        run_to_end(start_watermarked_gold(q.quote_silver(bronze), root + "/gold", root + "/_cp", delay="10 minutes"))
        return {(r.window.start.strftime("%H:%M"), r.max_price) for r in spark.read.parquet(root + "/gold").collect()}

    land([("10:00:10", 5.0), ("10:20:00", 7.0)])
    # The watermark reaches 10:10, which closes the 10:00 window only.
    assert run() == {("10:00", 5.0)}
    # 10:00:30 is behind the watermark and is dropped; 10:41 moves the watermark past the 10:20 window.
    land([("10:00:30", 99.0), ("10:40:00", 1.0)])
    land([("10:41:00", 2.0)])
    assert run() == {("10:00", 5.0), ("10:20", 7.0)}


def test_gold_state_over_many_micro_batches_equals_batch(spark, odd):
    import os
    import tempfile

    from larkspur.sinks.tables import run_to_end
    from larkspur.streaming.quotes import QuoteLayout, start_gold

    layout = QuoteLayout(tempfile.mkdtemp(prefix="gold-", dir=spark.sparkContext.getCheckpointDir().replace("file:", "")))
    silver = pq.silver_batch(spark, odd)
    # Six silver files in random order: late rows for already-emitted windows arrive in later micro-batches.
    silver.repartition(6).write.parquet(layout.silver)
    run_to_end(start_gold(spark, layout, max_files_per_trigger=1))
    commits = [f for f in os.listdir(layout.checkpoint("gold") + "/commits") if f.isdigit()]
    gold = spark.read.schema(q.GOLD_SCHEMA).parquet(layout.gold)
    batch = q.window_max_price(silver)
    assert len(commits) >= 6
    assert gold.exceptAll(batch).count() == 0 and batch.exceptAll(gold).count() == 0


def test_live_board_equals_the_newest_silver_rows(spark, small):
    order = ["confluent_timestamp", "Indian_Market_Price", "Market_Price_Change", "Market_ChangePercent", "Company_Name"]
    newest = {}
    for row in pq.silver_batch(spark, small).collect():
        rank = [(row[c] is not None, row[c]) if row[c] is not None else (False,) for c in order]
        if row.Symbol not in newest or rank > newest[row.Symbol][0]:
            newest[row.Symbol] = rank, tuple(row[c] for c in q.BOARD_COLUMNS)
    board = pq.live_board(spark, small, tables="board_test")
    assert sorted(map(tuple, board.collect()), key=repr) == sorted((v for _, v in newest.values()), key=repr)
    assert spark.table("board_test_silver").count() == pq.silver_batch(spark, small).count()


def test_live_board_runs_on_until_stopped(spark, small):
    before = {s.id for s in spark.streams.active}
    pq.live_board(spark, small, tables="board_live", interval="1 second")
    running = [s for s in spark.streams.active if s.id not in before]
    try:
        assert len(running) == 3
        for _ in running:  # each pass takes the input at least one layer further
            for stream in running:
                stream.processAllAvailable()
    finally:
        for stream in running:
            stream.stop()
    spark.catalog.refreshTable("board_live_board")
    expected = q.latest_quotes(pq.silver_batch(spark, small)).collect()
    assert sorted(map(tuple, spark.table("board_live_board").collect()), key=repr) == sorted(map(tuple, expected), key=repr)
