"""Quality rules whose cutoffs carry a statistical guarantee.

A rule rejects documents on which a measure exceeds a cutoff. How strict the
cutoffs may be is not set by hand: labelled holdout documents of good quality
show how many each setting of all rules would wrongly reject, and a setting is
only used if an exact binomial bound keeps the true rate of false rejections
under a limit. Settings are tested from lax to strict, up to the first that
fails; tests in a fixed order need no correction for their number. Each stratum
(language) is tested apart, with a correction for the number of strata. Where
labels are too few for a guarantee, the rules stay off. Everything runs as
Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.storage import saved
from tempest.llm.wordcolumns import bound, split_words
from tempest.sources.tables import read_table

#: Measures that rules test, as SQL over the counted columns, and the strictest cutoff of each.
RULES = {
    "symbols per word": ("n_symbols / n_words", 0.1),
    "share of repeated words": ("n_repeat_words / n_words", 0.2),
    "repeated lines per word": ("n_dup_lines / n_words", 0.02),
    "exclamation marks per word": ("n_marks / n_words", 0.1),
    "characters per word": ("word_chars / n_words", 10),
}
#: Settings in the order of their tests: the strictest cutoffs times such a factor.
SETTINGS = [8, 4, 3, 2, 1.5, 1.25, 1]
FALSE_REJECTIONS = 0.05
ERROR_CHANCE = 0.05


def _repeat_words(words: Column) -> Column:
    """Words inside windows of three words that occur twice or more in the text.

    Sorting the windows' hashes with their places brings equal windows together.
    """
    def positions(hashes: Column) -> Column:
        keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return bound(keyed, lambda k: F.sort_array(F.array_distinct(F.flatten(F.filter(
            F.zip_with(F.slice(k, 1, F.size(k) - 1), F.slice(k, 2, F.size(k) - 1),
                       lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"]))),
            lambda pair: pair.isNotNull())))))

    def covered(starts: Column) -> Column:
        following = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.lit(2**31 - 1)))
        return F.aggregate(F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(3))),
                           F.lit(0).cast("long"), lambda total, n: total + n)

    windows = bound(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])))
    counted = bound(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), bound(positions(h), covered)).otherwise(0))
    return F.when(F.size(words) > 3, counted).otherwise(0).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Add counts of words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bound(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeat_words(w).alias("n_repeat_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars")))

    def occurrences(characters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")

    return docs.select(
        *[c for c in ("doc_id", "lang") if c in docs.columns],
        counts.alias("counts"), occurrences("#*$%&|<>").alias("n_symbols"),
        occurrences("!").alias("n_marks"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "counts.*").drop("counts")


def _at_most(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X binomial with n trials; terms are kept as logarithms."""
    odds = rate / (1 - rate)
    start = F.struct((n * F.log(F.lit(1 - rate))).alias("term"),
                     F.exp(n * F.log(F.lit(1 - rate))).alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i * odds)
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    return F.when(k == 0, start["total"]).otherwise(F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), start, add, lambda s: s["total"]))


def _excess() -> dict[str, Column]:
    """Each rule's measure as a multiple of its strictest cutoff."""
    return {name: F.expr(measure) / cutoff for name, (measure, cutoff) in RULES.items()}


def guaranteed_settings(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """The strictest admissible ``setting`` of each stratum; none where no setting is.

    ``labels`` has ``doc_id`` and ``quality``; documents of quality 1 are the
    holdout. With probability 0.95, the rules wrongly reject at most 5 % of
    good documents in every stratum.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()
    holdout = measures.filter("not base_failed").join(good, "doc_id", "left_semi")
    strata = max(1, holdout.select("stratum").distinct().count())
    rejected = [F.struct(F.lit(float(s)).alias("setting"), F.count(F.when(F.col("excess") > s, 1)).alias("k"))
                for s in SETTINGS]
    # A stricter setting rejects no fewer documents, so those that pass come before the first that fails.
    return (holdout.select("stratum", F.greatest(*_excess().values()).alias("excess"))
            .groupBy("stratum").agg(F.count("*").alias("n"), F.array(*rejected).alias("tried"))
            .select("stratum", "n", F.inline("tried"))
            .filter(F.col("k") < F.col("n") * FALSE_REJECTIONS)
            .filter(_at_most(F.col("k"), F.col("n"), FALSE_REJECTIONS) <= ERROR_CHANCE / strata)
            .groupBy("stratum").agg(F.min("setting").alias("setting")))


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge each document: measures, ``base_failed``, ``kept`` and the ``rules`` it broke.

    Documents under 50 words, or with over half of their words in repeated
    windows, fail at once. Null texts have no words and fail; a null ``lang``
    is a stratum of its own. Every row of ``docs`` gives one row.
    """
    measures = saved(text_measures(docs).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .withColumn("stratum", F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")),
        "measures")
    broken = F.array_compact(F.array(*[F.when(excess > F.col("setting"), F.lit(name))
                                       for name, excess in _excess().items()]))
    return (measures.join(guaranteed_settings(measures, labels), "stratum", "left")
            .withColumn("rules", F.when(~F.col("base_failed"), broken)
                        .otherwise(F.array().cast("array<string>")))
            .withColumn("kept", ~F.col("base_failed") & (F.size("rules") == 0))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "rules"))


def quality_rules_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Judge ``documents`` by rules set on ``labels``."""
    return apply_quality_rules(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "labels"))
