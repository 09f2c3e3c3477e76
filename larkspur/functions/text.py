"""Text cleaning expressions shared by the jobs."""

from __future__ import annotations

import html
import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT = T.StringType()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letters_only(text: Column | str) -> Column:
    """Keeps ASCII letters only, case unchanged ('Red_Fox7' -> 'RedFox')."""
    return F.regexp_replace(_col(text), "[^a-zA-Z]", "")


def trim_space(text: Column | str) -> Column:
    """Trims all surrounding white space, newlines and tabs included."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


# Characters by entity name as HTML 5 lists them; names without a semicolon are those that may lack it.
_NAMED = {name: char.replace("\xa0", " ") for name, char in html.entities.html5.items()}
# Numbers below 160 include control characters and those that stand for a Windows character.
_NUMBERED = {str(n): html.unescape(f"&#{n};").replace("\xa0", " ") for n in range(161)}
_BARE = "|".join(sorted((n for n in _NAMED if not n.endswith(";")), key=len, reverse=True))
_NUMBER = r"^#(?:([0-9]+)|[xX]([0-9a-fA-F]+));?"
_NAME = rf"^(?:[A-Za-z][A-Za-z0-9]*;|{_BARE})"


def _lookup(table: dict[str, str], key: Column) -> Column:
    return F.try_element_at(F.from_json(F.lit(json.dumps(table)), T.MapType(_TEXT, _TEXT)), key)


def _character(number: Column) -> Column:
    """The character of a code point, told in decimal; one that Unicode does not allow is the replacement character."""
    code = number.try_cast("long")
    bad = code.isNull() | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF)
    wide = F.decode(F.unhex(F.lpad(F.hex(F.when(~bad, code)), 8, "0")), "UTF-32")
    return F.coalesce(_lookup(_NUMBERED, code.cast("string")), wide, F.lit("\ufffd"))


def _decoded(part: Column) -> Column:
    """Text that followed an ``&``, its entity decoded."""
    number, name = F.regexp_extract(part, _NUMBER, 0), F.regexp_extract(part, _NAME, 0)
    digits, hexed = F.regexp_extract(part, _NUMBER, 1), F.regexp_extract(part, _NUMBER, 2)
    # A name that is none may still begin with one that needs no semicolon.
    known = F.when(_lookup(_NAMED, name).isNotNull(), name).otherwise(F.regexp_extract(part, f"^(?:{_BARE})", 0))
    rest = lambda used: F.substr(part, F.length(used) + 1)
    return (
        F.when(number != "", F.concat(_character(F.when(digits != "", digits).otherwise(F.conv(hexed, 16, 10))), rest(number)))
        .when(known != "", F.concat(_lookup(_NAMED, known), rest(known)))
        .otherwise(F.concat(F.lit("&"), part))
    )


def html_unescape(text: Column | str) -> Column:
    """Decodes all named and numeric HTML entities; a no-break space becomes a space."""
    # The first part follows no "&".  The text is named once, so that it is also computed once.
    parts = F.split(F.translate(_col(text), "\xa0", " "), "&")
    return F.array_join(F.transform(parts, lambda part, at: F.when(at == 0, part).otherwise(_decoded(part))), "")


def html_text(fragment: Column | str) -> Column:
    """Inner text of an HTML fragment: tags removed, entities decoded, trimmed."""
    no_tags = F.regexp_replace(_col(fragment), r"<[^>]*>", "")
    return trim_space(html_unescape(no_tags))
