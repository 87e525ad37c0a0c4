"""Quality rules: a threshold table compiled into one native projection.

``measures`` computes counts of a text; every rule of a threshold table
bounds one ratio of those counts, and a document is kept when the base rule
and all rules hold. Nothing is shuffled and no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklap.llm.text import SPACES, let, total, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as with was on be are by this from or an at not "
    "der die das und ist den von zu mit sich des auf für nicht ein eine dem im auch als "
    "le la les de des et en un une du est que qui dans pour au sur par ou ne "
    "el los las y del se con por su para al lo como más no una"
).split()
#: Codes of these languages.
STOP_WORD_LANGUAGES = ("en", "eng", "de", "deu", "ger", "fr", "fra", "fre", "es", "spa")


@dataclass(frozen=True)
class Rule:
    """Bounds on ``top / bottom``; applied to texts with at least ``min_words`` words."""

    name: str
    top: str
    bottom: str
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0


#: Thresholds that natural prose in any of the four languages meets with a wide margin.
RULES = (
    Rule("mean_word_length", "word_chars", "n_words", low=2.0, high=15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.3),
    Rule("stop_word_ratio", "n_stop_words", "n_words", low=0.02, min_words=50),
    Rule("capital_word_ratio", "n_capital_words", "n_words", high=0.5, min_words=20),
    Rule("duplicate_line_ratio", "n_dup_lines", "n_lines", high=0.5, min_words=20),
)


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more in the text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(p: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(p, j)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(p, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

        return let(let(placed, repeated), lambda at: total(F.transform(
            at, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW))).cast("long")
        )))

    zero = F.lit(0).cast("long")
    windows = let(hashes, lambda h: F.when(F.size(h) <= WINDOW, F.array().cast("array<long>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[h[i + k] for k in range(WINDOW)]))
    ))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), zero).otherwise(covered(w)))


def measures(text: Column) -> Column:
    """A struct of counts of one text; a null text counts as empty.

    ``word_chars`` are the code points in words. ``n_dup_lines`` are lines with
    a word that equal an earlier line. ``n_repeat_words`` are the words in
    five-word windows found twice or more, first occurrences included.
    """
    text = F.coalesce(text, F.lit(""))

    def counts(t: Column, w: Column, lines: Column) -> Column:
        chars = F.length(t)
        as_long = lambda c: c.cast("long")
        n_lines = as_long(F.size(lines))
        return F.struct(
            as_long(F.size(w)).alias("n_words"),
            as_long(F.length(F.translate(t, SPACES, ""))).alias("word_chars"),
            as_long(chars - F.length(F.translate(t, SYMBOLS, ""))).alias("n_symbols"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _repeated_words(F.transform(w, lambda x: F.xxhash64(x))).alias("n_repeat_words"),
            as_long(F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS)))).alias("n_stop_words"),
            as_long(F.size(F.filter(w, lambda x: x.rlike("^[^a-z]*[A-Z]{2}[^a-z]*$")))).alias("n_capital_words"),
        )

    lines = lambda t: F.filter(F.split(t, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    return let(text, lambda t: let(words(t), lambda w: let(lines(t), lambda rows: counts(t, w, rows))))


def base_failed(m: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def stop_words_known(docs: DataFrame, m: Column) -> Column:
    """Whether stop words can judge a text: by its ``lang``, or without one unless most of it is in another script than Latin."""
    text = F.coalesce(F.col("text"), F.lit(""))
    other_script = F.length(text) - F.length(F.regexp_replace(text, r"[\p{L}&&[^\p{IsLatin}]]", ""))
    by_script = 2 * other_script <= m["word_chars"]
    if "lang" not in docs.columns:
        return by_script
    code = F.regexp_extract(F.lower("lang"), "^[a-z]*", 0)
    return F.when(F.coalesce(code, F.lit("")) != "", code.isin(*STOP_WORD_LANGUAGES)).otherwise(by_script)


def passes(m: Column, rules: tuple[Rule, ...] = RULES, stop_words: Column | None = None) -> Column:
    """All rules of the threshold table as one condition on the measures; those on stop words only where ``stop_words`` holds."""
    verdict = F.lit(True)
    for r in rules:
        ratio = m[r.top] / F.greatest(m[r.bottom], F.lit(1))
        holds = (m["n_words"] < r.min_words) | ratio.between(r.low, r.high)
        if r.top == "n_stop_words" and stop_words is not None:
            holds = holds | ~stop_words
        verdict = verdict & holds
    return verdict


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail; repeated rows are judged
    alike; of the other columns of ``docs`` only ``lang`` is read, if there is one.
    """
    m = F.col("m")
    measured = docs.withColumn("m", measures(F.col("text")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words")
    return measured.select(
        "doc_id", *[m[n].alias(n) for n in names], base_failed(m).alias("base_failed"), (~base_failed(m) & passes(m, rules, stop_words_known(docs, m))).alias("kept")
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with all their columns."""
    m = "__measures"
    measured = docs.withColumn(m, measures(docs["text"]))
    return measured.where(~base_failed(F.col(m)) & passes(F.col(m), rules, stop_words_known(docs, F.col(m)))).drop(m)
