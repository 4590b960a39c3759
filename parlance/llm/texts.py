"""Word splitting and row keys shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but the space and the control characters TAB to CR.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def text_key(text: Column) -> Column:
    """16-byte key that equal texts share; NULL counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def text_bytes(text: Column) -> Column:
    """The text in UTF-8; empty for NULL."""
    return F.coalesce(text, F.lit("")).cast("binary")


def nested(docs: DataFrame, *more: Column) -> DataFrame:
    """``docs`` with its columns inside one struct ``row``, so that no added column can clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *more)
