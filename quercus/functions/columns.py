"""Column expressions used across the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def xlog2x(n: Column | str) -> Column:
    """``n * log2(n)`` with the convention ``0 * log2(0) = 0``.

    Spark's ``log2(0)`` is NULL, so the zero case is taken out explicitly.
    """
    n = F.col(n) if isinstance(n, str) else n
    return F.when(n > 0, n.cast("double") * F.log2(n.cast("double"))).otherwise(F.lit(0.0))


def split_fields(line: Column | str) -> Column:
    """Split a raw record on every comma, with no quoting and no trimming.

    Trailing empty fields are dropped, an empty line gives one empty field and a line of
    commas only gives an empty array (the behaviour of Java's ``String.split(",")``).
    ``\\z`` anchors at the very end, so a trailing carriage return is kept as a field.
    """
    line = F.col(line) if isinstance(line, str) else line
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(line.rlike(r"^,+\z"), F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(F.split(F.regexp_replace(line, r",+\z", ""), ",", -1))
    )


def weight_band(weight_g: Column | str) -> Column:
    """Categorical band of a parcel weight in grams; NULL when unknown or negative."""
    w = F.col(weight_g) if isinstance(weight_g, str) else weight_g
    return (
        F.when(w.isNull() | (w < 0), F.lit(None).cast("string"))
        .when(w < 1000, F.lit("light"))
        .when(w < 5000, F.lit("medium"))
        .when(w < 20000, F.lit("heavy"))
        .otherwise(F.lit("bulky"))
    )


def length_band(n_chars: Column | str) -> Column:
    """Document length band: under 500 characters short, under 2000 medium, else long."""
    n = F.col(n_chars) if isinstance(n_chars, str) else n_chars
    return F.when(n < 500, "short").when(n < 2000, "medium").otherwise("long")


def price_band(price: Column | str) -> Column:
    """Order price band: under 150000 low, under 350000 mid, else high."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(p < 150000, "low").when(p < 350000, "mid").otherwise("high")


def quantity_band(qty: Column | str) -> Column:
    """Line quantity band: up to 17 low, up to 34 mid, else high."""
    q = F.col(qty) if isinstance(qty, str) else qty
    return F.when(q <= 17, "low").when(q <= 34, "mid").otherwise("high")


def utc_date(instant: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session's time zone."""
    t = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))


def majority(n: Column | str, label: Column | str) -> Column:
    """Aggregate: the label with the largest count, ties to the greatest label.

    ``max(struct(n, label))`` orders by count and then by label, which is exactly the tie
    rule; ``mode`` and ``max_by`` break ties differently.
    """
    n = F.col(n) if isinstance(n, str) else n
    label = F.col(label) if isinstance(label, str) else label
    return F.max(F.when(n > 0, F.struct(n.alias("n"), label.alias("label"))))["label"]


def entropy_from_counts(total: Column | str, sum_xlogx: Column | str) -> Column:
    """Base-2 entropy from ``N`` and ``sum_c n_c log2 n_c``: ``log2 N - sum / N``; 0 when N is 0."""
    t = F.col(total) if isinstance(total, str) else total
    s = F.col(sum_xlogx) if isinstance(sum_xlogx, str) else sum_xlogx
    return F.when(t > 0, (xlog2x(t) - s) / t.cast("double")).otherwise(F.lit(0.0))
