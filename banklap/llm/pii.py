"""Personal data: base patterns, and identifiers found through contexts that the base ones share.

Four patterns find e-mail addresses, IP addresses, card and phone numbers.
Their contexts then serve as seeds: a context (the word before, the two words
before, or the word after) that mostly goes with known personal data is
trusted, values that it goes with become known in turn, and after a few rounds
the trusted contexts mark identifiers that no base pattern describes. All steps are native expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklap.functions.joins import bounded_broadcast
from banklap.llm.stored import written
from banklap.llm.text import let, running_starts, total, words

# Possessive repeats keep matching linear and iterative on very long texts. An
# e-mail or IP address starts where its run of characters starts, or right
# after the previous match; trying later places of a run cannot succeed.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Identifier-like words: ten or more letters, digits and signs with at least six digits.
CANDIDATE = r"(?<![A-Za-z0-9])(?=(?:[A-Za-z_.-]*+[0-9]){6})[A-Za-z0-9][A-Za-z0-9_.-]{8,}+"
FOUND = "context"
#: Characters before and after a value in which its contexts are sought.
REACH = 40


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the card number check."""
    def value(d: Column, i: Column) -> Column:
        doubled = d * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled).cast("long")

    ones = F.transform(F.split(F.reverse(digits), ""), lambda c: F.coalesce(c.try_cast("int"), F.lit(0)))
    return total(F.transform(ones, value)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as structs of ``start``, ``end`` (code points) and ``value``.

    Spark gives the matches but not their places: the text between matches,
    from splitting at the same pattern, has the lengths that locate them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def placed(values: Column, between: Column) -> Column:
        lengths = F.zip_with(F.slice(between, 1, F.size(values)), values, lambda g, v: (F.length(g) + F.length(v)).cast("long"))
        return let(running_starts(lengths), lambda starts: F.transform(values, lambda v, i: F.struct(
            (starts[i] + F.length(between[i])).alias("start"),
            (starts[i] + F.length(between[i]) + F.length(v)).alias("end"),
            v.alias("value"),
        )))

    return let(found, lambda v: F.when(F.size(v) > 0, let(gaps, lambda g: placed(v, g))).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    ))


def _spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.concat_ws(":", F.lit(kind), m["start"], m["end"]))


def _mentions(docs: DataFrame) -> DataFrame:
    """Per document: the valid matches of each base kind, and the identifier-like words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    digit = text.rlike("[0-9]")
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def valid(kind: str) -> Column:
        return F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))

    columns = {kind: F.when(needs.get(kind, digit), valid(kind)).otherwise(none) for kind in PATTERNS}

    def contexts(m: Column) -> Column:
        # A word counts if it is whole: between spaces, or at an end of the text.
        reach = F.least(m["start"], F.lit(REACH)).cast("int")
        before = F.substring(text, m["start"].cast("int") - reach + 1, reach)
        after = F.substring(text, m["end"].cast("int") + 1, F.lit(REACH))
        around = F.struct(
            F.when(m["start"] <= REACH, F.concat(F.lit(" "), before)).otherwise(before).alias("before"),
            F.when(F.length(after) < REACH, F.concat(after, F.lit(" "))).otherwise(after).alias("after"),
        )
        return let(around, lambda near: F.filter(F.array(*[
            F.when(word != "", F.concat(F.lit(place), F.lower(F.regexp_replace(word, r"\s+", " "))))
            for place, word in (
                ("<1 ", F.regexp_extract(near["before"], r"\s(\S*\p{L}\S*)\s*$", 1)),
                ("<2 ", F.regexp_extract(near["before"], r"\s(\S+\s+\S+)\s*$", 1)),
                (">1 ", F.regexp_extract(near["after"], r"^\S*\s+(\S*\p{L}\S*)\s", 1)),
            )
        ]), lambda c: c.isNotNull()))

    def with_context(found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"], m["end"], m["value"], contexts(m).alias("contexts")))

    columns["other"] = with_context(F.when(digit, matches(text, CANDIDATE)).otherwise(none))
    columns["seeds"] = with_context(F.flatten(F.array(*[columns[k] for k in PATTERNS])))
    return docs.select("doc_id", *[c.alias(n) for n, c in columns.items()])


def _scored_contexts(graph: DataFrame, rounds: int, support: int, confidence: float) -> DataFrame:
    """Contexts with enough values and a high score, with their ``mentions``."""
    scored = graph.withColumn("score", F.col("known"))
    mean = F.sum("score") / (F.count("*") + 1)
    for _ in range(rounds - 1):
        contexts = scored.groupBy("context").agg(F.when(F.count("*") >= support, mean).otherwise(0.0).alias("trust"))
        values = graph.join(contexts, "context").groupBy("value").agg(
            F.when(F.max("known") == 1.0, 1.0).otherwise(F.max("trust")).alias("score")
        )
        scored = graph.join(values, "value")
    final = scored.groupBy("context").agg(mean.alias("trust"), F.count("*").alias("n"), F.sum("mentions").alias("mentions"))
    return final.where((F.col("n") >= support) & (F.col("trust") >= confidence)).select("context", "mentions")


def _occurrences(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each of the given ``phrase`` values, words or pairs of words, occurs in the texts."""
    pairs = lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b))
    phrase = let(words(F.lower(F.coalesce("text", F.lit("")))), lambda w: F.concat(w, pairs(w)))
    return docs.select(F.explode(phrase).alias("phrase")).join(bounded_broadcast(phrases), "phrase").groupBy("phrase").agg(F.count("*").alias("all"))


def trusted_contexts(mentions: DataFrame, docs: DataFrame, rounds: int = 3, support: int = 5, confidence: float = 0.8) -> DataFrame:
    """Contexts that go with personal data, scored over the graph of contexts and values.

    A value found by a base pattern scores 1, any other starts at 0. In each
    round a context scores the mean of its values, counted as one value more
    than it has, and a value scores as its best context. Contexts need
    ``support`` distinct values and a score of ``confidence``, and that share of
    all places where their words occur must be next to identifiers: this leaves
    out common words. Leaving contexts out only lowers scores, so the words
    are counted for the contexts alone that pass without this rule.
    """
    pairs = [
        mentions.select(F.explode(column).alias("m")).select(F.explode("m.contexts").alias("context"), "m.value", F.lit(known).alias("known"))
        for column, known in (("seeds", 1.0), ("other", 0.0))
    ]
    graph = written(pairs[0].unionByName(pairs[1]).groupBy("context", "value").agg(
        F.max("known").alias("known"), F.count("*").alias("mentions")
    ), "contexts")
    likely = written(_scored_contexts(graph, rounds, support, confidence).withColumn("phrase", F.expr("substring(context, 4)")), "likely-contexts")
    if likely.isEmpty():
        return likely.select("context")
    counted = likely.join(_occurrences(docs, likely.select("phrase").distinct()), "phrase")
    telling = written(counted.where(F.col("mentions") >= confidence * F.col("all")).select("context"), "telling-contexts")
    return _scored_contexts(graph.join(bounded_broadcast(telling), "context", "left_semi"), rounds, support, confidence).select("context")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts per kind, ``base_sha256``, ``spans`` and ``n_context``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by kind
    and start; spans found through contexts have the kind ``context`` and come
    last, and ``n_context`` counts them. ``base_sha256`` is the digest of the list without them. Null and
    empty texts have no spans, repeated rows give repeated results, rows without
    an id get the base spans alone, and other columns of ``docs`` are not read.
    """
    mentions = written(_mentions(docs), "mentions")
    overlaps = lambda m: F.exists("seeds", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    mentions = mentions.withColumn("other", F.filter("other", lambda m: ~overlaps(m)))
    in_context = mentions.select("doc_id", F.explode("other").alias("m")).select("doc_id", "m.start", "m.end", F.explode("m.contexts").alias("context"))
    found = in_context.join(trusted_contexts(mentions, docs), "context", "left_semi").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found")
    )
    base = F.concat_ws(",", F.flatten(F.array(*[_spans(kind, F.col(kind)) for kind in PATTERNS])))
    more = F.concat_ws(",", _spans(FOUND, F.coalesce("found", F.array().cast("array<struct<start:bigint,end:bigint>>"))))
    result = mentions.join(found, "doc_id", "left").withColumns({"base": base, "more": more})
    empty = lambda name: F.when(F.col(name) != "", F.col(name))
    return result.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2("base", 256).alias("base_sha256"),
        F.concat_ws(",", empty("base"), empty("more")).alias("spans"),
        F.greatest(F.size("found"), F.lit(0)).cast("long").alias("n_context"),
    )
