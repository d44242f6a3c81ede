"""Rows of a table of texts told apart, also where ids repeat or are null.

An operator knows documents by ``doc_id``.  Where rows are kept or dropped by its
results, an id alone would take other texts along; here id and text make the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


MOST_SENT = 100_000  # keys that every task can hold, a few megabytes


def row_key(row: str = "") -> Column:
    """``doc_id`` with a hash of the text, as one value that never is null."""
    return F.struct(F.col(f"{row}doc_id").alias("doc_id"), F.xxhash64(f"{row}text").alias("text_hash"))


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` for an operator: ``doc_id`` is the row key; ``text`` and ``columns`` follow."""
    return docs.select(row_key().alias("doc_id"), "text", *columns)


def join_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join whole rows, as a column ``row``, to an operator's results by their key.

    Columns of ``docs`` can have any name, those of ``found`` included.  Up to ``MOST_SENT``
    results are sent to the tasks that read ``docs``, so no text moves; beyond that both sides
    are shuffled.  ``found`` is counted, so it should be a table.
    """
    if found.count() <= MOST_SENT:
        found = F.broadcast(found)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return packed.join(found, row_key("row.") == F.col("doc_id"), how)


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not among ``gone(doc_id)``."""
    return join_rows(docs, gone.select("doc_id"), "left_anti").select("row.*")
