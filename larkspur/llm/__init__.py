"""Operators that prepare training text: language, quality and toxicity models, deduplication, mixing, tokens.

Each module holds one operator with a general interface over any DataFrame, and a
job of (spark, tables_dir) that applies it to the stored ``documents`` table.
"""
