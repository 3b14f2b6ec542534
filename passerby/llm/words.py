"""Word and array expressions shared by the text operators; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    """How many words a text has, without building them."""
    t = F.coalesce(text, F.lit(""))
    return F.regexp_count(t, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it.

    Lambdas re-evaluate what they enclose for every element; a bound lambda
    variable is evaluated before.
    """
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    """Sum of an array of whole numbers; 0 when empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x.cast("long"))
