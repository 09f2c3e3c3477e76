"""JSON parsing helpers.

Payloads arrive as text that may be Python ``repr`` output (single quotes),
cut off, or hold a Python ``None``.  Spark's ``from_json`` accepts single
quotes and, with partial results, keeps the fields parsed before an error.
That is right for a field of the wrong type (a price written as text becomes
NULL, the record is kept) but wrong for broken syntax, where the record must
be dropped.  It also ignores whatever follows the first object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The text's fields under ``schema`` if it is one JSON object and nothing else, otherwise NULL.

    Wrong-typed fields are NULL.  The text is parsed once, as the only element of a list:
    broken syntax or further text breaks the list, a second object makes it longer.
    """
    listed = F.from_json(F.concat(F.lit('{"v":['), text, F.lit("]}")), T.StructType([T.StructField("v", T.ArrayType(schema))]))["v"]
    return F.get(F.get(F.filter(F.array(listed), lambda found: F.size(found) == 1), F.lit(0)), F.lit(0))


def rows_if(condition: Column, *columns: Column) -> Column:
    """Generator giving one row of ``columns`` when ``condition`` holds, none otherwise.

    Used instead of a filter on a parsed struct: the optimizer pushes filters
    below projections and shuffles, which would parse the text twice (once in
    the pushed filter, once in the projection); a generator keeps one parse.
    """
    return F.inline(F.when(condition, F.array(F.struct(*columns))))
