"""Column helpers for text shared by the native operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body) -> Column:
    """``body`` applied to ``value`` after computing ``value`` once per row.

    A column expression that appears several times, or inside a lambda, may
    be evaluated at each use; binding it as a lambda variable evaluates it once.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order: maximal runs of characters other than ``SPACES``."""
    one_space = F.translate(text, SPACES[1:], " " * (len(SPACES) - 1))
    return F.array_remove(F.split(one_space, " "), "")


def total(numbers: Column) -> Column:
    """Sum of an array of longs (0 when empty)."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_starts(lengths: Column, chunk: int = 256) -> Column:
    """For an array of lengths laid end to end, where each one starts (from 0).

    Array appends copy, so the sums run inside chunks and over the chunk
    totals; long arrays cost far less than the square of their size.
    """

    def starts(array: Column, first: Column) -> Column:
        empty = F.struct(first.alias("next"), F.array().cast("array<long>").alias("all"))
        return F.aggregate(
            array,
            empty,
            lambda acc, x: F.struct((acc["next"] + x).alias("next"), F.array_append(acc["all"], acc["next"]).alias("all")),
            lambda acc: acc["all"],
        )

    zero = F.lit(0).cast("long")

    def over(array: Column) -> Column:
        pieces = F.transform(F.sequence(F.lit(1), F.size(array), F.lit(chunk)), lambda i: F.slice(array, i, chunk))
        return let(pieces, lambda p: let(
            starts(F.transform(p, total), zero),
            lambda firsts: F.flatten(F.transform(p, lambda piece, i: starts(piece, firsts[i]))),
        ))

    return let(lengths, lambda a: F.when(F.size(a) == 0, F.array().cast("array<long>")).otherwise(over(a)))
