"""Brute-force readings with Python's own parsers, to check the Spark jobs against."""

import ast
import json
import os


def has_python_literal(obj):
    """True when a parsed Python literal holds None or a boolean anywhere."""
    if obj is None or isinstance(obj, bool):
        return True
    if isinstance(obj, dict):
        return any(has_python_literal(v) for v in obj.values())
    if isinstance(obj, list):
        return any(has_python_literal(v) for v in obj)
    return False


def parse_object(text):
    """A JSON object, or single-quoted text without None/True/False; else None."""
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        try:
            obj = ast.literal_eval(text)
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            return None
        if has_python_literal(obj):
            return None
    return obj if isinstance(obj, dict) else None


def as_number(raw):
    return float(raw) if isinstance(raw, (int, float)) and not isinstance(raw, bool) else None


def as_long(raw):
    return int(raw) if isinstance(raw, int) and not isinstance(raw, bool) else None


def as_text(raw):
    if isinstance(raw, str):
        return raw
    if isinstance(raw, (int, float)) and not isinstance(raw, bool):
        return str(raw)
    return None


def rows(df, *cols):
    """Sorted tuples of a DataFrame's rows (or of the given columns)."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)


def forget_last_batch(checkpoint):
    """Leaves a stream as after a failure between storing its last micro-batch and marking it as done."""
    commits = os.path.join(checkpoint, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))
