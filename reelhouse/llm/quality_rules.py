"""Reject low-quality documents by a cascade of cheap text rules.

Every rule is a Spark expression over a document's text and its words, so the
whole cascade runs inside the JVM in one pass without a shuffle.  Rules are tried
one after another and the first that rejects a document ends its evaluation.
Their order changes the cost only, never the outcome, so it is chosen for speed:
a sample shows how long each rule takes and how many documents it rejects, and
rules with most rejections per second come first.

Words are runs of characters other than the space and the ASCII control
characters 9 to 13.  A null text has no words.  Rows are judged one by one, so
repeated rows get equal verdicts.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.once import with_once
from reelhouse.llm.batches import free_name, read_corpus

SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 1000


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def count_matches(text: Column, pattern: str) -> Column:
    """How many single characters of ``text`` match ``pattern``."""
    return F.size(F.split(F.coalesce(text, F.lit("")), pattern, -1)) - 1


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines(text: Column) -> Column:
    lines = lines_with_words(text)
    return F.size(lines) - F.size(F.array_distinct(lines))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """The number of words inside three-word windows that occur more than once in the text.

    Each window becomes one number, 34 bits of its hash before 30 bits of its
    place, which a row's largest size cannot exceed.  Sorting the numbers brings
    equal windows together; only windows with such a neighbour are compared by
    their words.
    """

    def beside(items: Column, same) -> Column:
        """The items for which ``same`` holds with the next one, then those for which it does with the one before."""
        first = F.filter(items, lambda x, i: same(x, F.get(items, i + 1)))
        rest = F.filter(items, lambda x, i: same(x, F.get(items, i - 1)))
        return let(first, lambda found: F.when(F.size(found) == 0, found).otherwise(F.concat(found, rest)))

    def window(i: Column) -> list[Column]:
        return [F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)]

    places = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    numbers = F.transform(places, lambda i: F.shiftleft(F.xxhash64(*window(i)), 30).bitwiseOR(i))
    place = F.lit((1 << 30) - 1)
    near = let(F.sort_array(numbers), lambda items: beside(items, lambda x, y: x.bitwiseXOR(y).between(0, place)))
    named = F.transform(
        F.array_distinct(near), lambda x: let(x.bitwiseAND(place).cast("int"), lambda i: F.struct(F.struct(*window(i)).alias("words"), i.alias("at")))
    )
    equal = let(F.sort_array(named), lambda items: beside(items, lambda x, y: x["words"] == y["words"]))
    starts = F.sort_array(F.array_distinct(F.transform(equal, lambda x: x["at"])))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda done, at: F.struct((done["total"] + at + 3 - F.greatest(done["end"], at)).alias("total"), (at + 3).alias("end")),
    )
    return covered["total"]


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` is true for documents to drop."""

    name: str
    rejects: Column


def base_rules(words: Column) -> list[Rule]:
    """Texts under 50 words, or with more than half of their words in repeated windows."""
    return [
        Rule("too few words", F.size(words) < 50),
        Rule("repeated phrases", repeated_words(words) * 100 > F.size(words) * 50),
    ]


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the further rules look at."""
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches(text, r"[#*$%&|<>]"),
        "n_exclamations": count_matches(text, "!"),
        "n_lines": F.size(lines_with_words(text)),
        "n_dup_lines": repeated_lines(text),
    }


def further_rules(measure: dict[str, Column]) -> list[Rule]:
    """Signs of tables, markup, menus and shouting rather than prose."""
    n_words, chars = measure["n_words"], measure["word_chars"]
    return [
        Rule("symbols", measure["n_symbols"] * 10 > n_words),
        Rule("repeated lines", measure["n_dup_lines"] * 2 >= F.greatest(measure["n_lines"], F.lit(1))),
        Rule("word length", (chars < n_words * 3) | (chars > n_words * 12)),
        Rule("exclamations", measure["n_exclamations"] * 10 > n_words * 3),
    ]


def by_rejections_per_cost(rows: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` in the order that rejects most documents per second on the first ``sample_rows`` rows.

    The sample is taken once, and from no more partitions than it needs.
    """
    sample = rows.sparkSession.createDataFrame(rows.head(sample_rows), rows.schema)

    def timed(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - began, rejected

    timed(F.lit(False))
    overhead, _ = timed(F.lit(False))
    rates = {}
    for rule in rules:
        seconds, rejected = timed(rule.rejects)
        rates[rule.name] = (rejected + 1) / max(seconds - overhead, 1e-3)
    return sorted(rules, key=lambda rule: -rates[rule.name])


def passes(rules: list[Rule]) -> Column:
    """True when no rule rejects; rules after the first rejection are not evaluated."""
    rejected = F.lit(False)
    for rule in rules:
        rejected = rejected | F.coalesce(rule.rejects, F.lit(False))
    return ~rejected


def keep_good_documents(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that no rule rejects."""
    name = free_name(docs, "words")
    split = with_once(docs, name, word_list(F.col(text)))
    rules = base_rules(F.col(name)) + further_rules(measures(F.col(text), F.col(name)))
    ordered = by_rejections_per_cost(split.select(text, name), rules, sample_rows)
    return split.where(passes(ordered)).select(*docs.columns)


def quality_measures(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The reported measures of each document, whether it fails the base rules, and whether it is kept.

    The cascade of further rules uses the measures that are reported anyway, and
    computes others only for documents that no earlier rule has rejected.
    """
    split = with_once(docs.select("doc_id", "text"), "words", word_list(F.col("text")))
    words = F.col("words")
    every = measures(F.col("text"), words) | {"n_repeat_words": repeated_words(words)}
    reported = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = with_once(split, "m", F.struct(*(every[name].alias(name) for name in reported)))
    rules = further_rules(every | {name: F.col(f"m.{name}") for name in reported})
    ordered = by_rejections_per_cost(measured.select("text", "words", "m"), rules, sample_rows)
    failed = (F.col("m.n_words") < 50) | (F.col("m.n_repeat_words") * 100 > F.col("m.n_words") * 50)
    return measured.select(
        "doc_id",
        *(F.col(f"m.{name}").cast("bigint").alias(name) for name in reported),
        failed.alias("base_failed"),
        (~failed & passes(ordered)).alias("kept"),
    )


def quality_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality_measures(read_corpus(spark, folder, "documents"))
