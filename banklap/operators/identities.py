"""A lasting id for every rider, where names are shared and spelled in several ways.

Starts can belong to one person when their names are equal without white
space, their terms (``grad``) are equal or one is empty, their years of birth
differ by at most one, and they are in different races. Starts join the first
person that they fit, in the order of racing, so later races never change
earlier ids.

What a start joins depends only on the terms and birth years of its name in
the race: once such a line-up has been placed, the same line-up is placed alike
ever after. Only distinct line-ups are therefore walked through in order, and
the result is joined to all starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklap.functions import columns as C

#: Stands for an unknown year of birth.
UNKNOWN = 0


class Person:
    """The term and the years of birth that a person's starts have shown so far."""

    def __init__(self, person_id: str):
        self.id, self.grad, self.first, self.last = person_id, "", None, None

    def fits(self, grad: str, birth: int) -> bool:
        if grad and self.grad and grad != self.grad:
            return False
        return birth == UNKNOWN or self.first is None or self.last - 1 <= birth <= self.first + 1

    def add(self, grad: str, birth: int) -> None:
        self.grad = self.grad or grad
        if birth != UNKNOWN:
            self.first = birth if self.first is None else min(self.first, birth)
            self.last = birth if self.last is None else max(self.last, birth)


def _place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Person ids for the line-ups of each name, which arrive together and in order of racing."""
    name, people = None, []
    for frame in frames:
        placed = []
        for row in frame.itertuples(index=False):
            if row.clean_name != name:
                name, people = row.clean_name, []
            here: list[Person] = []
            for start, car in zip(row.line_up, row.cars):
                grad, birth = start["grad"], start["birth"]
                person = next((p for p in people if p not in here and p.fits(grad, birth)), None)
                if person is None:
                    person = Person(f"{row.race_id}:{car}")
                    people.append(person)
                person.add(grad, birth)
                here.append(person)
            placed.append([p.id for p in here])
        yield frame[["clean_name", "line_up"]].assign(people=placed)


def rider_identities(riders: DataFrame) -> DataFrame:
    """``riders`` (one row per race_id and car_num) with a ``person_id``, the race and car of the person's first start.

    Starts without a name are persons of their own. No two persons of a result
    could be joined. Use ``person_id`` as the key of ``previous_start`` to look
    up a rider's history by person instead of by name.
    """
    clean = F.regexp_replace(F.coalesce("name", F.lit("")), r"(?U)\s+", "")
    grad = F.regexp_replace(F.coalesce("grad", F.lit("")), r"(?U)\s+", "")
    birth = F.coalesce(C.year_of("race_date") - F.col("age"), F.lit(UNKNOWN)).cast("int")
    starts = riders.select("race_id", "race_date", "car_num", clean.alias("clean_name"), grad.alias("grad"), birth.alias("birth"))
    # At most the cars of one race meet in a list.
    races = starts.filter("clean_name <> ''").groupBy("clean_name", "race_id").agg(
        F.min("race_date").alias("race_date"), F.array_sort(F.collect_list(F.struct("grad", "birth", "car_num"))).alias("all")
    ).select(
        "clean_name", "race_id", "race_date", F.transform("all", lambda s: F.struct(s["grad"].alias("grad"), s["birth"].alias("birth"))).alias("line_up"),
        F.col("all.car_num").alias("cars"),
    )
    first = races.groupBy("clean_name", "line_up").agg(F.min(F.struct("race_date", "race_id", "cars")).alias("first"))
    ordered = first.select("clean_name", "line_up", "first.*").repartition("clean_name").sortWithinPartitions("clean_name", "race_date", "race_id")
    line_up = "array<struct<grad:string,birth:int>>"
    placed = ordered.mapInPandas(_place, f"clean_name string, line_up {line_up}, people array<string>")
    found = races.join(placed, ["clean_name", "line_up"]).select("race_id", F.explode(F.arrays_zip("cars", "people")).alias("s")).select(
        "race_id", F.col("s.cars").alias("car_num"), F.col("s.people").alias("person_id")
    )
    own = F.concat_ws(":", "race_id", "car_num")
    return riders.join(found, ["race_id", "car_num"], "left").withColumn("person_id", F.coalesce("person_id", own))
