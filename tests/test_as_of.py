"""What was valid or newest at a moment: lookup rows of users and topic quotes of pages, against brute force."""

import datetime as dt

import pytest

from larkspur.operators import profiles as p
from larkspur.plans import pages as page_jobs
from larkspur.plans import profiles as profile_jobs
from larkspur.plans import quotes as quote_jobs


@pytest.mark.parametrize("source", ["small", "odd"])
def test_users_get_the_lookup_row_of_the_time(spark, source, request):
    source = request.getfixturevalue(source)
    low = lambda v: (v is not None, v if v is not None else "")
    listed = {}
    for r in profile_jobs.lookup_table(spark, source).collect():
        listed.setdefault(r.username, []).append(r)
    wanted = []
    for r in p.raw_usernames(profile_jobs.bronze_batch(spark, source)).collect():
        valid = [v for v in listed.get(r.nameoftheuser, []) if v.listed_since is None or v.listed_since <= r.curr_timestamp.date()]
        if r.nameoftheuser and valid:
            best = max(valid, key=lambda v: (v.listed_since or dt.date.min, low(v.account_tier), low(v.region_code)))
            wanted.append((r.curr_timestamp, r.seed, r.nameoftheuser, best.account_tier, best.region_code, best.listed_since))
    found = [tuple(r) for r in profile_jobs.lookup_as_of(spark, source).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str) and found


@pytest.mark.parametrize("source", ["small", "odd"])
def test_pages_meet_the_newest_quote_of_their_symbol(spark, source, request):
    source = request.getfixturevalue(source)
    quotes = {}
    for r in quote_jobs.silver_batch(spark, source).where("Indian_Market_Price IS NOT NULL").collect():
        quotes.setdefault(r.Symbol, []).append((r.confluent_timestamp, r.Indian_Market_Price))
    rows = page_jobs.feed_check(spark, source).collect()
    pages = {r.page_id: r.price for r in page_jobs.page_fields(spark, source).where("stock_name <> ''").collect()}
    assert {r.page_id: r.page_price for r in rows} == pages and len(rows) == len(pages)
    for r in rows:
        newest = max((q for q in quotes.get(r.Symbol, []) if r.Symbol and q[0] <= r.fetched_at), default=(None, None))
        assert (r.feed_time, r.feed_price) == newest
        assert r.difference == (None if None in (r.page_price, r.feed_price) else r.page_price - r.feed_price)
    assert any(r.feed_price is not None for r in rows)
