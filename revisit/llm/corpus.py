"""Helpers for the required corpus columns, ``doc_id`` and ``text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.schema import require_columns

DOCUMENT_KEY = ("doc_id", "text_key")


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def sanitise_utf8(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and binary ``text`` to avoid column name collisions in downstream operators."""
    require_columns(docs, ("doc_id", "text"), "the corpus")
    return docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct and add ``doc_id`` and ``text_key`` as the key for joining results back.

    ``text_key`` is a hash of the text, which distinguishes rows with duplicate or null ids.
    """
    require_columns(docs, ("doc_id", "text"), "the corpus")
    return docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long"),
        F.xxhash64(to_utf8_bytes("text")).alias("text_key"),
    )
