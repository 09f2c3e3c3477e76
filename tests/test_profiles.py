"""Profile flow: parsing, flattening, lookup join, drops, merges, gold split, evolution."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from brute import as_long, as_text, forget_last_batch, parse_object
from larkspur.operators import profiles as p
from larkspur.plans import profiles as pp
from larkspur.sinks.tables import drain, run_to_end
from larkspur.sources.files import table_path
from larkspur.streaming import profiles as sp

T0 = dt.datetime(2026, 3, 2, 8, 30, 5)


def _user(username, **extra):
    # Made-up user records; passwords and hashes are invented for the test.
    user = {"gender": "female", "name": {"title": "Ms", "first": "Lena", "last": "Okafor"},
            "location": {"street": "1 Mill Lane", "city": "Velmont", "state": "Ferrow", "zip": 12345},
            "picture": {"large": "l", "medium": "m", "thumbnail": "t"}, "email": "x@example.invalid",
            "username": username, "password": "made-up", "salt": "s", "md5": "m", "sha1": "s1", "sha256": "s2",
            "registered": 1400000000, "dob": -60000000, "phone": "1", "cell": "2"}
    user.update(extra)
    return user


def _responses(spark, bodies):
    rows = [("https://profiles.example.invalid/api/", T0, 200, b) for b in bodies]
    return spark.createDataFrame(rows, "request_url string, fetched_at timestamp, http_status int, body string")


def _lookup(spark):
    return spark.createDataFrame(
        [("redfox", "basic", "N", None), ("bluejay", "plus", "S", None), ("twin", "basic", "E", None),
         ("twin", "plus", "W", None), (None, "basic", "E", None)],
        "username string, account_tier string, region_code string, listed_since date")


def test_lookup_join_cases(spark):
    bodies = [
        json.dumps({"results": [_user("redfox42")], "nationality": "US", "seed": "a", "version": "1.4"}),
        json.dumps({"results": [_user("red_fox7")], "nationality": "", "seed": "b", "version": "1.4"}),
        json.dumps({"results": [_user("bluejay9")], "nationality": None, "seed": "c", "version": "1.4"}),
        json.dumps({"results": [_user("RedFox1")], "nationality": "US", "seed": "d", "version": "1.4"}),
        json.dumps({"results": [_user("twin5")], "nationality": "FR", "seed": "e", "version": "1.4"}),
        json.dumps({"results": [_user(None)], "nationality": "US", "seed": "f", "version": "1.4"}),
        json.dumps({"results": [], "nationality": "US", "seed": "g", "version": "1.4"}),
        json.dumps({"results": [_user("redfox1", location={"street": "s", "city": "c", "state": "t", "zip": "AB1 2CD"})],
                    "nationality": "GB", "seed": "h", "version": "1.4"}),
    ]
    bronze = p.profile_bronze(_responses(spark, bodies))
    silver = p.label_gold_table(p.join_lookup(p.flatten_profiles(bronze), _lookup(spark)))
    got = sorted((r.seed, r.nameoftheuser, r.gold_table, r.region_code) for r in silver.collect())
    assert got == [("a", "redfox", "available", "N"), ("b", "redfox", "available", "N"),
                   ("c", "bluejay", "not_available", "S"), ("e", "twin", "available", "E"),
                   ("e", "twin", "available", "W"), ("h", "redfox", "available", "N")]
    zip_row = silver.where(F.col("seed") == "h").first()
    assert zip_row.zip is None and zip_row.city == "c" and zip_row.Date == "2026-03-02" and zip_row.Time == "08:30:05"
    assert silver.columns == [f.name for f in p.SILVER_SCHEMA.fields] + ["gold_table"]


def test_unparsed_bodies(spark):
    # Made-up bodies: a Python repr holding None, a cut-off body, an empty body, an error object.
    bodies = ["{'results': [], 'nationality': None}", '{"results": [{"username": "a"}', "",
              '{"error": "Service Unavailable"}', "{'results': [], 'nationality': 'US'}"]
    responses = _responses(spark, bodies)
    assert sorted(r.body for r in p.unparsed_responses(responses).collect()) == sorted(bodies[:3])
    assert p.profile_bronze(responses).count() == 2


def _py_elements(spark, tables_dir):
    out = []
    for r in spark.read.parquet(table_path(tables_dir, "profile_responses")).collect():
        obj = parse_object(r.body)
        if obj is None or not isinstance(obj.get("results"), list):
            continue
        for u in obj["results"]:
            u = u if isinstance(u, dict) else {}
            name = as_text(u.get("username"))
            clean = None if name is None else re.sub("[^a-zA-Z]", "", name)
            out.append((as_text(obj.get("seed")), name, clean, as_text(obj.get("nationality")),
                        as_long((u.get("location") or {}).get("zip") if isinstance(u.get("location"), dict) else None)))
    return out


def test_flatten_matches_brute_force(spark, odd):
    expected = _py_elements(spark, odd)
    flat = p.raw_usernames(pp.bronze_batch(spark, odd)).select("seed", "username", "nameoftheuser")
    assert sorted(map(tuple, flat.collect()), key=repr) == sorted([e[:3] for e in expected], key=repr)
    zips = p.flatten_profiles(pp.bronze_batch(spark, odd)).select("seed", "nationality", "zip")
    assert sorted(map(tuple, zips.collect()), key=repr) == sorted([(e[0], e[3], e[4]) for e in expected], key=repr)


def test_drops_and_matches_cover_every_element(spark, odd):
    bronze = pp.bronze_batch(spark, odd)
    lookup = pp.lookup_table(spark, odd)
    names = p.raw_usernames(bronze)
    listed = lookup.select(F.col("username").alias("_l")).where(F.col("_l") != "").distinct()
    matched = names.join(listed, names["nameoftheuser"] == listed["_l"], "left_semi")
    drops = p.join_drops(bronze, lookup)
    assert matched.count() + drops.count() == names.count()
    assert drops.join(listed, drops["nameoftheuser"] == listed["_l"], "left_semi").count() == 0


def test_username_merges_match_brute_force(spark, odd):
    groups = {}
    for seed, raw, clean, *_ in _py_elements(spark, odd):
        if clean is None:
            continue
        names, count = groups.get(clean, (set(), 0))
        groups[clean] = (names | {raw}, count + 1)
    expected = sorted((k, len(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2)
    got = sorted(map(tuple, p.username_merges(pp.bronze_batch(spark, odd)).collect()))
    assert got == expected and got


def test_gold_split_equals_silver_and_stream_equals_batch(spark, small):
    gold = pp.gold_split(spark, small).drop("Silver_timestamp")
    lookup = pp.lookup_table(spark, small)
    batch = p.label_gold_table(p.join_lookup(p.flatten_profiles(pp.bronze_batch(spark, small)), lookup))
    batch = batch.drop("Silver_timestamp")
    assert gold.exceptAll(batch).count() == 0 and batch.exceptAll(gold).count() == 0
    assert gold.where((F.col("gold_table") == "available") != F.col("nationality").isNotNull()).count() == 0


def test_catalog_preview_and_day(spark, small):
    preview = pp.gold_catalog(spark, small)
    counts = {r.gold_table: r["count"] for r in preview.groupBy("gold_table").count().collect()}
    assert counts == {"available": 10, "not_available": 10}
    day = pp.gold_by_date(spark, small, "2026-03-03")
    assert day.count() > 0 and {r.Date for r in day.select("Date").collect()} == {"2026-03-03"}
    assert pp.gold_by_date(spark, small, "1999-01-01").count() == 0


def test_evolve_widens_registered_table(spark, small):
    table = pp.silver_evolve(spark, small)
    assert set(table.columns) == {f.name for f in p.SILVER_SCHEMA.fields}
    plain = pp.silver_stream(spark, small).drop("Silver_timestamp")
    widened = table.select(*plain.columns)
    assert widened.exceptAll(plain).count() == 0 and plain.exceptAll(widened).count() == 0


def test_unparsed_job_writes_quarantine(spark, odd):
    expected = sum(1 for r in spark.read.parquet(table_path(odd, "profile_responses")).collect()
                   if parse_object(r.body) is None)
    assert pp.unparsed_responses(spark, odd).count() == expected


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    from larkspur.plans import quotes as pq

    for name in ("profile_responses", "user_lookup", "quote_feed"):
        spark.read.parquet(table_path(small, name)).repartition(3).write.parquet(table_path(str(tmp_path), name))
    assert pp.bronze_ingest(spark, str(tmp_path)).count() == pp.bronze_ingest(spark, small).count() > 0
    assert pq.bronze_ingest(spark, str(tmp_path)).count() == pq.bronze_ingest(spark, small).count() > 0


def test_gold_with_one_empty_table(spark, small, tmp_path):
    responses = spark.read.parquet(table_path(small, "profile_responses"))
    named = responses.where(F.get_json_object("body", "$.nationality").isNotNull() & (F.get_json_object("body", "$.nationality") != ""))
    named.write.parquet(table_path(str(tmp_path), "profile_responses"))
    spark.read.parquet(table_path(small, "user_lookup")).write.parquet(table_path(str(tmp_path), "user_lookup"))
    split = pp.gold_split(spark, str(tmp_path))
    assert split.count() > 0
    assert pp.layers(spark, str(tmp_path)).count() == split.count()


def test_one_day_read_prunes_partitions(spark, small):
    day = pp.gold_by_date(spark, small, "2026-03-03")
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(Date" in plan and "2026-03-03" in plan


def test_nationality_counts_add_up_over_stored_gold(spark, small):
    layout = pp._layers(spark, small, "nationality-test")
    gold = pp.gold_union(spark, layout).collect()
    expected = {}
    for row in gold:
        expected.setdefault((row.Date, row.nationality), []).append(row.nameoftheuser)
    found = pp.nationality_counts(spark, small, stored=layout.root).collect()
    assert {(r.Date, r.nationality): (r.profiles, r.users) for r in found} == {
        k: (len(v), len(set(v))) for k, v in expected.items()}


def _equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_repeated_bronze_batch_reaches_silver_once(spark, small, tmp_path):
    layout = sp.ProfileLayout(str(tmp_path / "layers"))
    responses = pp.responses_stream(spark, table_path(small, "profile_responses"))
    lookup = pp.lookup_table(spark, small)
    run_to_end(sp.start_bronze(responses, layout))
    run_to_end(sp.start_silver(spark, layout, lookup))
    for name in ("bronze", "silver"):
        forget_last_batch(layout.checkpoint(name))
    sp.run_layers(spark, responses, lookup, layout)
    silver = spark.read.schema(p.SILVER_SCHEMA).parquet(layout.silver).drop("Silver_timestamp")
    batch = p.join_lookup(p.flatten_profiles(pp.bronze_batch(spark, small)), lookup).drop("Silver_timestamp")
    assert _equal(silver, batch)


def test_live_layers_account_for_every_response_that_lands_while_they_run(spark, small, tmp_path):
    tables, root = str(tmp_path / "tables"), str(tmp_path / "live")
    responses = spark.read.parquet(table_path(small, "profile_responses"))
    spark.read.parquet(table_path(small, "user_lookup")).write.parquet(table_path(tables, "user_lookup"))
    halves = responses.randomSplit([0.5, 0.5], seed=1)
    landing = table_path(tables, "profile_responses")
    halves[0].write.parquet(landing)
    before = set(q.id for q in spark.streams.active)
    pp.live_layers(spark, tables, root=root, interval="1 second")
    running = [q for q in spark.streams.active if q.id not in before]
    assert len(running) == 5
    halves[1].write.mode("append").parquet(landing)
    drain(running)
    found = {r.Date: r.asDict() for r in pp.live_layers(spark, tables, root=root).collect()}
    day = F.date_format("fetched_at", "yyyy-MM-dd").alias("Date")
    counts = lambda frame: {r.Date: r["count"] for r in frame.groupBy("Date").count().collect()}
    gold = pp.gold_split(spark, small)
    assert {d: r["responses"] for d, r in found.items()} == counts(responses.select(day))
    for column, frame in {
        "unparsed": pp.unparsed_responses(spark, small).select(day),
        "dropped": pp.join_drops(spark, small).select(F.date_format("curr_timestamp", "yyyy-MM-dd").alias("Date")),
        "available": gold.where("gold_table = 'available'"), "not_available": gold.where("gold_table = 'not_available'"),
    }.items():
        assert {d: r[column] for d, r in found.items() if r[column]} == counts(frame)
    elements = pp.bronze_batch(spark, small).select(F.explode("results")).count()
    assert sum(r["users"] for r in found.values()) == elements
