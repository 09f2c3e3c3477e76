"""Quote fields from stored quote pages.

The quote sits in the first element whose id is ``quote-header-info``: the
company name in its first ``h1``, the price in its first ``fin-streamer``,
the change and the parenthesised percent in the ``span`` of the second and
third.  Pages are rarely well-formed XML, so the fields are located with
regular expressions on the text after the header's id, all as built-in
expressions (no Python in the row path).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.quotes import clean_number, strip_parens
from larkspur.functions.text import html_text

# What a page shows never comes from these.
UNSEEN_PATTERN = r"(?is)<!--.*?(?:-->|$)|<(script|style|template)\b.*?(?:</\1\s*>|$)"
_ATTRIBUTE = r"""\s+(?!(?i:id)\s*=)[^\s"'>/=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+))?"""
# A tag up to the header's id, which may be quoted or not; attribute names have any case.
HEADER_ID_PATTERN = (
    rf"""<([a-zA-Z][\w-]*)(?:{_ATTRIBUTE})*\s+(?i:id)\s*=\s*"""
    r"""(?:"quote-header-info"|'quote-header-info'|quote-header-info(?=[\s/>]))"""
)
H1_PATTERN = r"(?is)<h1\b[^>]*>(.*?)</h1\s*>"
STREAMER_PATTERN = r"(?is)<fin-streamer\b[^>]*>(.*?)</fin-streamer\s*>"
SPAN_PATTERN = r"(?is)<span\b[^>]*>(.*?)</span\s*>"


def visible(html: Column) -> Column:
    """A page without its comments and scripts; NULL for a page that never names the header."""
    return F.when(F.contains(html, F.lit("quote-header-info")), F.regexp_replace(html, UNSEEN_PATTERN, " "))


def header_section(seen: Column) -> Column:
    """The inside of the first element with the header's id; NULL when the page has none.

    The element ends where as many of its own tags have closed as have opened.
    One that never closes runs to the end of the page.
    """
    parts = F.split(seen, HEADER_ID_PATTERN, 2)
    tag = F.regexp_extract(seen, HEADER_ID_PATTERN, 1)
    pieces = F.split(F.element_at(parts, 2), F.concat(F.lit("(?i)</"), tag, F.lit(r"\s*>")))
    opened = F.transform(pieces, lambda p: F.size(F.split(p, F.concat(F.lit("(?i)<"), tag, F.lit(r"[\s>]")))) - 1)
    start = F.struct(F.lit(1).alias("depth"), F.lit(0).alias("pieces"))
    step = lambda a, n: F.when(a["depth"] <= 0, a).otherwise(
        F.struct((a["depth"] + n - 1).alias("depth"), (a["pieces"] + 1).alias("pieces")))
    inside = F.slice(pieces, F.lit(1), F.aggregate(opened, start, step)["pieces"])
    return F.when(F.size(parts) == 2, F.array_join(inside, " "))


def _nth_streamer(streamers: Column, n: int) -> Column:
    return F.try_element_at(streamers, F.lit(n))


def _span_text(fragment: Column) -> Column:
    return html_text(F.regexp_extract(fragment, SPAN_PATTERN, 1))


def quote_fields(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Adds stock_name, price, change and percent; all NULL for a page without a header."""
    sections = pages.select(*keep, visible(F.col(html)).alias("_seen")).select(*keep, header_section(F.col("_seen")).alias("_h"))
    found = sections.select(
        *keep,
        F.col("_h"),
        F.regexp_extract(F.col("_h"), H1_PATTERN, 1).alias("_h1"),
        F.regexp_extract_all(F.col("_h"), F.lit(STREAMER_PATTERN), 1).alias("_s"),
    )
    texts = found.select(
        *keep,
        F.col("_h").isNotNull().alias("_has"),
        html_text(F.col("_h1")).alias("_name"),
        html_text(_nth_streamer(F.col("_s"), 1)).alias("_price"),
        _span_text(_nth_streamer(F.col("_s"), 2)).alias("_change"),
        _span_text(_nth_streamer(F.col("_s"), 3)).alias("_percent"),
    )
    return texts.select(
        *keep,
        F.when(F.col("_has"), F.col("_name")).alias("stock_name"),
        F.when(F.col("_has"), clean_number(F.col("_price"))).alias("price"),
        F.when(F.col("_has"), clean_number(F.col("_change"))).alias("change"),
        F.when(F.col("_has"), strip_parens(F.col("_percent"))).alias("percent"),
    )
