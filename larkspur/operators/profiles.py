"""Transforms of the user-profile job: responses -> bronze -> silver -> gold.

Every function maps DataFrame to DataFrame and works on batch and streaming
frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.json import parse_object, rows_if
from larkspur.functions.quotes import date_string, time_string
from larkspur.functions.text import letters_only

_S = T.StringType()
_L = T.LongType()

USER_SCHEMA = T.StructType(
    [
        T.StructField("gender", _S),
        T.StructField("name", T.StructType([T.StructField("title", _S), T.StructField("first", _S), T.StructField("last", _S)])),
        T.StructField(
            "location",
            T.StructType(
                [T.StructField("street", _S), T.StructField("city", _S), T.StructField("state", _S), T.StructField("zip", _L)]
            ),
        ),
        T.StructField(
            "picture",
            T.StructType([T.StructField("large", _S), T.StructField("medium", _S), T.StructField("thumbnail", _S)]),
        ),
        T.StructField("email", _S),
        T.StructField("username", _S),
        T.StructField("password", _S),
        T.StructField("salt", _S),
        T.StructField("md5", _S),
        T.StructField("sha1", _S),
        T.StructField("sha256", _S),
        T.StructField("registered", _L),
        T.StructField("dob", _L),
        T.StructField("phone", _S),
        T.StructField("cell", _S),
    ]
)

# One API response body.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("results", T.ArrayType(USER_SCHEMA)),
        T.StructField("nationality", _S),
        T.StructField("seed", _S),
        T.StructField("version", _S),
    ]
)

BRONZE_SCHEMA = T.StructType(list(RESPONSE_SCHEMA.fields) + [T.StructField("curr_timestamp", T.TimestampType())])

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("username", _S),
        T.StructField("account_tier", _S),
        T.StructField("region_code", _S),
        T.StructField("listed_since", T.DateType()),
    ]
)

# Silver columns before the lookup's, in the order of the flattening select.
SILVER_BASE_COLUMNS = [
    "nationality", "gender", "email", "password", "dob", "phone", "cell", "registered", "salt", "sha256",
    "nameoftheuser", "sha1", "md5", "seed", "version", "title", "first", "last", "street", "city", "state", "zip",
    "large", "medium", "thumbnail", "Date", "Time", "Silver_timestamp", "curr_timestamp",
]

_BASE_TYPES = {
    "dob": _L, "registered": _L, "zip": _L,
    "Silver_timestamp": T.TimestampType(), "curr_timestamp": T.TimestampType(),
}

SILVER_SCHEMA = T.StructType(
    [T.StructField(c, _BASE_TYPES.get(c, _S)) for c in SILVER_BASE_COLUMNS] + list(LOOKUP_SCHEMA.fields)
)

GOLD_AVAILABLE = "available"
GOLD_NOT_AVAILABLE = "not_available"


def _parse(responses: DataFrame) -> DataFrame:
    first = responses.select("*", parse_object(F.col("body"), RESPONSE_SCHEMA).alias("_r"))
    return first.select("*", F.col("_r").isNotNull().alias("_is_object"))


def profile_bronze(responses: DataFrame) -> DataFrame:
    """Landed responses -> bronze rows (parsed body plus ``curr_timestamp``).

    A body that is one JSON object lands, error objects included (they have
    no ``results``); empty, cut-off or ``None``-holding bodies do not.  A
    field of the wrong type (a text zip) is NULL and the rest is kept.
    ``curr_timestamp`` is the time the response was landed.
    """
    return _parse(responses).select(rows_if(
        F.col("_is_object"),
        F.col("_r.results").alias("results"),
        F.col("_r.nationality").alias("nationality"),
        F.col("_r.seed").alias("seed"),
        F.col("_r.version").alias("version"),
        F.col("fetched_at").alias("curr_timestamp"),
    ))


def unparsed_responses(responses: DataFrame) -> DataFrame:
    """Landed responses whose body gives no bronze row, as landed."""
    return _parse(responses).select(
        rows_if(~F.col("_is_object"), *[F.col(c).alias(c) for c in ("request_url", "fetched_at", "http_status", "body")]))


def _elements(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        F.col("nationality"), F.col("seed"), F.col("version"), F.col("curr_timestamp"),
        F.explode(F.col("results")).alias("u"),
    )


def flatten_profiles(bronze: DataFrame, clock: Column | None = None) -> DataFrame:
    """One row per element of ``results`` (NULL or empty gives none).

    Leaf fields of name, location and picture are lifted by leaf name, the
    user name is reduced to ASCII letters as ``nameoftheuser``, and Date and
    Time format the landing time.  ``Silver_timestamp`` is processing time,
    or ``clock`` when given.
    """
    stamp = clock if clock is not None else F.current_timestamp()
    u = _elements(bronze)
    cols = {
        "nationality": F.col("nationality"),
        "seed": F.col("seed"),
        "version": F.col("version"),
        "curr_timestamp": F.col("curr_timestamp"),
        "Date": date_string("curr_timestamp"),
        "Time": time_string("curr_timestamp"),
        "Silver_timestamp": stamp.cast("timestamp"),
        "nameoftheuser": letters_only(F.col("u.username")),
    }
    for leaf in ("gender", "email", "password", "dob", "phone", "cell", "registered", "salt", "sha256", "sha1", "md5"):
        cols[leaf] = F.col(f"u.{leaf}")
    for group, leaves in (("name", ("title", "first", "last")), ("location", ("street", "city", "state", "zip")),
                          ("picture", ("large", "medium", "thumbnail"))):
        for leaf in leaves:
            cols[leaf] = F.col(f"u.{group}.{leaf}")
    return u.select(*[cols[c].alias(c) for c in SILVER_BASE_COLUMNS])


def raw_usernames(bronze: DataFrame) -> DataFrame:
    """One row per element: raw and cleaned user name, seed and landing time."""
    return _elements(bronze).select(
        F.col("curr_timestamp"), F.col("seed"), F.col("u.username").alias("username"),
        letters_only(F.col("u.username")).alias("nameoftheuser"),
    )


def _matchable() -> Column:
    return F.col("nameoftheuser").isNotNull() & (F.col("nameoftheuser") != F.lit(""))


def join_lookup(flat: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner equi-join of cleaned names with the lookup's ``username``.

    Exact and case-sensitive; unmatched, NULL and empty names drop, and a
    handle listed twice gives two rows.  The lookup's columns follow.
    Spark broadcasts the lookup only if its size statistics allow it.
    """
    side = lookup.select(*[F.col(f.name) for f in LOOKUP_SCHEMA.fields]).where(F.col("username").isNotNull())
    left = flat.where(_matchable())
    return left.join(side, left["nameoftheuser"] == side["username"], "inner")


def join_drops(bronze: DataFrame, lookup: DataFrame) -> DataFrame:
    """Elements that the lookup join drops: NULL, empty or unlisted cleaned names."""
    names = raw_usernames(bronze)
    listed = (
        lookup.select(F.col("username").alias("_listed"))
        .where(F.col("_listed").isNotNull() & (F.col("_listed") != F.lit("")))
        .distinct()
    )
    unmatched = names.join(listed, names["nameoftheuser"] == listed["_listed"], "left_anti")
    return unmatched.select("curr_timestamp", "seed", "username", "nameoftheuser")


def lookup_as_of(bronze: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each user with the lookup attributes that were valid when the response landed.

    Of the rows listed for the name by that date the latest counts, ties going to the
    greater tier, then region; a row without a date is older than any other.  All rows of
    a name are put in one list first, so that a name listed often still gives one row per user.
    """
    version = F.struct("listed_since", "account_tier", "region_code")
    listed = lookup.where("username <> ''").groupBy("username").agg(F.collect_set(version).alias("versions"))
    names = raw_usernames(bronze).select("curr_timestamp", "seed", "nameoftheuser").where(_matchable())
    valid = lambda v: v["listed_since"].isNull() | (v["listed_since"] <= F.to_date("curr_timestamp"))
    found = names.join(listed, names["nameoftheuser"] == listed["username"]).withColumn(
        "v", F.array_max(F.filter("versions", valid)))
    return found.where(F.col("v").isNotNull()).select(
        F.col("curr_timestamp").alias("fetched_at"), "seed", "nameoftheuser", "v.account_tier", "v.region_code", "v.listed_since")


def username_merges(bronze: DataFrame) -> DataFrame:
    """Cleaned names held by two or more distinct raw names (cleaning merged users)."""
    names = raw_usernames(bronze).where(F.col("nameoftheuser").isNotNull())
    return (
        names.groupBy("nameoftheuser")
        .agg(F.count_distinct("username").alias("raw_names"), F.count(F.lit(1)).alias("elements"))
        .where(F.col("raw_names") >= 2)
    )


def has_nationality() -> Column:
    """Gold split condition: an empty nationality counts as present."""
    return F.col("nationality").isNotNull()


def available(silver: DataFrame) -> DataFrame:
    return silver.where(has_nationality())


def not_available(silver: DataFrame) -> DataFrame:
    return silver.where(~has_nationality())


def label_gold_table(silver: DataFrame) -> DataFrame:
    """Adds ``gold_table``: the gold table each silver row goes to."""
    return silver.withColumn(
        "gold_table", F.when(has_nationality(), F.lit(GOLD_AVAILABLE)).otherwise(F.lit(GOLD_NOT_AVAILABLE))
    )
