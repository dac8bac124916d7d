"""Column expressions for whole texts, built from Spark SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` is the faster way where a text has no other letters.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


_RUN = 256


def running(values: Column, first: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running results of ``combine`` over an array, such as sums or maxima.

    ``first`` is a value that changes none, and ``combine`` must be associative.
    An array that grows by one element is copied each time, so long ones are
    taken in parts, whose results meet afterwards.
    """

    def results(part: Column) -> Column:
        def add(done: Column, value: Column) -> Column:
            return F.concat(done, F.array(combine(F.coalesce(F.get(done, F.size(done) - 1), first), value)))

        return F.aggregate(part, F.slice(F.array(first), 1, 0), add)

    def joined(parts: Column) -> Column:
        before = F.concat(F.array(first), results(F.transform(parts, lambda part: F.element_at(part, -1))))
        return F.flatten(F.zip_with(parts, F.slice(before, F.lit(1), F.size(parts)), lambda part, base: F.transform(part, lambda value: combine(base, value))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_RUN))
    return let(F.transform(starts, lambda at: results(F.slice(values, at, F.lit(_RUN)))), joined)


def hex_digest(text: Column) -> Column:
    return F.sha2(text, 256)
