"""Quote pages: header-scoped extraction, cleaning, producers and the round trip."""

import json
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from larkspur.operators.pages import quote_fields
from larkspur.plans import pages as pg
from larkspur.sources.files import table_path

HEADER = """<div id="quote-header-info"><div><br></div>
  <div><div><div><h1>{name}</h1></div></div></div>
  <div><div><div><fin-streamer>{price}</fin-streamer>
    <fin-streamer><span>+3.50</span></fin-streamer>
    <fin-streamer><span>(+0.28%)</span></fin-streamer></div></div></div>
</div>"""


def _fields(spark, *pages):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(pages)], "page_id bigint, html string")
    return [tuple(r)[1:] for r in quote_fields(df).orderBy("page_id").collect()]


def test_header_fields(spark):
    decoy = "<h1>Market Watch</h1><aside><fin-streamer>0.00</fin-streamer></aside>"
    page = decoy + HEADER.format(name="\n   Tata &amp; Sons (TATA.NS)  \n", price="1,23,456.75")
    assert _fields(spark, page) == [("Tata & Sons (TATA.NS)", 123456.75, 3.5, "+0.28%")]
    assert _fields(spark, HEADER.format(name="Acme Ltd (ACM.X)", price="N/A"))[0][1] is None
    assert _fields(spark, HEADER.format(name="Acme Ltd (ACM.X)", price="-"))[0][1] is None
    assert _fields(spark, decoy + "<p>no quote here</p>") == [(None, None, None, None)]


class _Header(HTMLParser):
    """Brute-force reading of the first quote header with Python's HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.done = False
        self.h1, self.streamers = None, []
        self.in_h1 = self.in_streamer = self.in_span = False
        self.text = ""

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if self.depth == 0:
            if dict(attrs).get("id") == "quote-header-info":
                self.depth = 1
            return
        if tag not in ("br",):
            self.depth += 1
        if tag == "h1" and self.h1 is None:
            self.in_h1, self.text = True, ""
        elif tag == "fin-streamer":
            self.in_streamer, self.text = True, ""
            self.streamers.append({"text": "", "span": None})
        elif tag == "span" and self.in_streamer:
            self.in_span, self.text = True, ""

    def handle_endtag(self, tag):
        if self.done or self.depth == 0:
            return
        if tag == "h1" and self.in_h1:
            self.h1, self.in_h1 = self.text, False
        elif tag == "span" and self.in_span:
            self.streamers[-1]["span"], self.in_span = self.text, False
        elif tag == "fin-streamer" and self.in_streamer:
            self.streamers[-1]["text"], self.in_streamer = self.raw, False
        self.depth -= 1
        if self.depth == 0:
            self.done = True

    def handle_data(self, data):
        self.text += data
        if self.in_streamer and not self.in_span:
            self.raw = getattr(self, "raw", "") if self.streamers[-1]["text"] else ""
        if self.in_streamer:
            self.raw = (getattr(self, "raw", "") or "") + data


def _number(text):
    try:
        return float(text.strip().replace(",", ""))
    except (ValueError, AttributeError):
        return None


def _py_fields(html):
    p = _Header()
    p.feed(html)
    if p.depth == 0 and not p.done:
        return (None, None, None, None)
    s = p.streamers + [{"text": None, "span": None}] * 3
    name = (p.h1 or "").strip()
    percent = (s[2]["span"] or "").strip().strip("()")
    return (name, _number(s[0]["text"]), _number(s[1]["span"]), percent)


def test_matches_python_html_parser(spark, odd):
    pages = spark.read.parquet(table_path(odd, "quote_pages"))
    expected = sorted(((r.page_id,) + _py_fields(r.html) for r in pages.collect()), key=repr)
    got = sorted(map(tuple, quote_fields(pages).collect()), key=repr)
    assert got == expected


def test_producer_and_parser_agree(spark, odd):
    fields = {r.page_id: r for r in pg.page_fields(spark, odd).collect()}
    quoted = [r for r in fields.values() if r.stock_name]
    messages = pg.producer_json(spark, odd)
    assert messages.count() == len(quoted)
    assert all(r.key is None for r in messages.collect())
    for r in messages.limit(50).collect():
        doc = json.loads(r.value)
        assert len(doc["market_details"]) == 1 and "data_produced_timestamp" in doc["market_details"][0]
    silver = pg.pages_to_silver(spark, odd)
    assert silver.count() == len(quoted)
    prices = sorted((r.Indian_Market_Price for r in silver.collect()), key=repr)
    assert prices == sorted((r.price for r in quoted), key=repr)


def test_keyed_producer_rounds(spark, odd):
    keyed = pg.producer_keyed(spark, odd).collect()
    keys = [r.key.decode() for r in keyed]
    assert all(k.startswith("group ") and " key " in k for k in keys)
    assert len(set(keys)) == len(keys)


def test_keyed_producer_publishes_every_quote(spark, small):
    assert pg.producer_keyed(spark, small).count() == pg.page_messages(spark, small).count()


def test_rank_within_matches_window_with_a_hot_key(spark):
    from pyspark.sql import Window

    from larkspur.operators.producer import rank_within

    df = spark.range(400_000).select(
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 1000 > 0, F.concat(F.lit("k"), F.col("id") % 13)).alias("key"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(500_000))).alias("t"), "id", F.repeat(F.lit("payload"), 5).alias("text"))
    expected = df.withColumn("plain", F.row_number().over(Window.partitionBy("key").orderBy("t", "id")) - 1)
    got = rank_within(df, "key", ["t", "id"]).select("id", "rank", "text")
    assert expected.join(got, "id").where("plain = rank").count() == 400_000


def _one_page(spark, html):
    from larkspur.operators.pages import quote_fields

    row = quote_fields(spark.createDataFrame([(1, html)], "page_id long, html string")).first()
    return row.stock_name, row.price, row.change, row.percent


def test_fields_stay_inside_the_header(spark):
    after = "<h1>Decoy</h1><fin-streamer>9</fin-streamer>"
    assert _one_page(spark, f'<div id="quote-header-info"><div></div></div>{after}')[:2] in ((None, None), ("", None))
    inner = "<div><h1>Caf&eacute; &#8211; A&#x27;s</h1></div><fin-streamer>1,5</fin-streamer>"
    page = f'<div data-id="quote-header-info"><h1>No</h1></div><div id="quote-header-info">{inner}</div>{after}'
    assert _one_page(spark, page)[:2] == ("Café – A's", 15.0)


@pytest.mark.parametrize("tag", [
    "<div id=quote-header-info>", '<DIV class="a > b" ID="quote-header-info">', "<div\n id = 'quote-header-info' hidden>"])
def test_the_header_is_found_however_its_id_is_written(spark, tag):
    page = f"{tag}<h1>Acme (A.X)</h1><fin-streamer>7</fin-streamer></div><h1>Decoy</h1>"
    assert _one_page(spark, page)[:2] == ("Acme (A.X)", 7.0)


def test_text_that_only_mentions_the_header_is_no_header(spark):
    inside = '<div id="quote-header-info"><h1>No</h1><fin-streamer>1</fin-streamer></div>'
    decoys = f"""<!-- {inside} --><script>var q = '{inside}';</script><p title='x id="quote-header-info"'>id="quote-header-info"</p><h1>No</h1>"""
    assert _one_page(spark, decoys) == (None,) * 4
    assert _one_page(spark, decoys + inside.replace("No", "Yes (Y.X)").replace("1</fin", "2</fin"))[:2] == ("Yes (Y.X)", 2.0)
