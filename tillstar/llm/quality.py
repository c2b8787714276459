"""Quality rules whose thresholds follow each language and source.

Every document is measured with SQL functions alone. The measures of each
(language, source) group go into mergeable KLL quantile sketches, and a
document fails where a measure lies far outside the middle half of its group.
A source that is full of code or tables thereby gets wider limits than a
source of plain prose, with no cutoff fixed in advance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.scratch import Scratch

#: Characters that separate words.
SPACES = " \t\n\u000b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Shares measured in each document, and the least distance between a group's
#: quartile and its limit. Without it, a group whose documents are all alike
#: would reject the first one that differs a little.
SHARES = {
    "symbol_share": 0.04,
    "capital_share": 0.20,
    "mark_share": 0.04,
    "repeated_line_share": 0.40,
    "stutter_share": 0.15,
}
#: The limit lies this many interquartile ranges beyond the upper quartile.
FENCE = 3.0
#: Groups with fewer documents use the sketch of their language, and languages
#: with fewer use that of the whole corpus.
MIN_GROUP = 200
SKETCH_K = 400


def measure(rows: DataFrame) -> DataFrame:
    """Replace column ``text`` with its measures; other columns stay.

    ``n_repeat_words`` counts the words that lie in any 8-word window found
    more than once in the text. Windows are compared by 64-bit hash.
    A null text measures like an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    carried = [c for c in rows.columns if c != "text"]
    split = rows.select(
        *carried,
        F.when(trimmed != "", F.split(trimmed, WORD_BREAK)).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("[!?]")).cast("long").alias("n_marks"),
    )
    counted = split.select(
        *carried,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_capitals",
        "n_marks",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("_hashes"),
    )
    return _with_repeated_words(counted)


def _with_repeated_words(counted: DataFrame) -> DataFrame:
    # A stutter is a word followed by itself. Each step below doubles the words that one hash stands for: 2, 4, 8. The
    # shorter array of a pair leaves nulls at the end, cut off at the last step.
    stutters = F.filter("_hashes", lambda x, i: x == F.get("_hashes", i + 1))
    hashed = counted.withColumn("n_stutters", F.size(stutters).cast("long"))
    carried = [c for c in hashed.columns if c != "_hashes"]
    for shift in (1, 2, 4):
        shifted = F.slice("_hashes", F.lit(shift + 1), F.size("_hashes"))
        hashed = hashed.select(*carried, F.zip_with("_hashes", shifted, lambda a, b: F.xxhash64(a, b)).alias("_hashes"))
    windows = hashed.select(
        *carried,
        F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))).alias("_hashes"),
    )
    ordered = windows.select(
        *carried,
        F.when(
            F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
            F.sort_array(F.transform("_hashes", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))),
        ).alias("_ordered"),
    )

    def twin(row: Column, i: Column) -> Column:
        before, after = F.get("_ordered", i - 1), F.get("_ordered", i + 1)
        return row["hash"].eqNullSafe(before["hash"]) | row["hash"].eqNullSafe(after["hash"])

    starts = ordered.select(
        *carried,
        F.sort_array(F.transform(F.filter("_ordered", twin), lambda row: row["at"])).alias("_starts"),
    )
    covered = F.transform(
        "_starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW)))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x)
    return starts.select(*carried, F.coalesce(total, F.lit(0).cast("long")).alias("n_repeat_words"))


def _shares(measured: DataFrame) -> DataFrame:
    chars = F.greatest("word_chars", F.lit(1))
    return measured.withColumns(
        {
            "symbol_share": F.col("n_symbols") / chars,
            "capital_share": F.col("n_capitals") / chars,
            "mark_share": F.col("n_marks") / chars,
            "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "stutter_share": F.col("n_stutters") / F.greatest("n_words", F.lit(1)),
        }
    )


def _limits(sketched: DataFrame, level: str) -> DataFrame:
    keys = [c for c in ("lang", "source") if c in sketched.columns]
    limits = []
    for share, least in SHARES.items():
        low = F.kll_sketch_get_quantile_double(share, F.lit(0.25))
        high = F.kll_sketch_get_quantile_double(share, F.lit(0.75))
        limits.append((high + F.greatest(FENCE * (high - low), F.lit(least))).alias(share))
    return sketched.where(F.col("n") >= MIN_GROUP if keys else F.lit(True)).select(*keys, F.struct(*limits).alias(level))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """One row per (lang, source) with the upper limit of every share.

    Sketches are built before the shuffle, one per group and task, so a source
    that holds most of the corpus costs no more than any other. Sketches of a
    language and of the corpus are merged from those of the groups.
    """
    k = F.lit(SKETCH_K)
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(share, k).alias(share) for share in SHARES)
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(share, k).alias(share) for share in SHARES)]
    own = _limits(groups, "own")
    by_language = _limits(groups.groupBy("lang").agg(*merged), "by_language")
    overall = _limits(groups.agg(*merged), "overall")
    g, o, b = groups.select("lang", "source").alias("g"), own.alias("o"), by_language.alias("b")
    return (
        g.join(o, F.col("g.lang").eqNullSafe(F.col("o.lang")) & F.col("g.source").eqNullSafe(F.col("o.source")), "left")
        .join(b, F.col("g.lang").eqNullSafe(F.col("b.lang")), "left")
        .join(F.broadcast(overall), F.lit(True), "left")
        .select("g.lang", "g.source", F.coalesce("own", "by_language", "overall").alias("limits"))
    )


def judge(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Measure ``rows`` (text, lang, source and any column named ``document``)
    and add ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 20 words, or with over 30 %
    of its words in repeated 8-word windows. Of the others, those above a limit
    of their group are not kept. Null languages and sources are groups of their
    own; repeated rows are judged alike; an empty table gives an empty result.
    """
    measured = scratch.keep(_shares(measure(rows)), "measured")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    within = reduce(lambda a, b: a & b, (F.col(share) <= F.col("limits")[share] for share in SHARES))
    # Once written, the limits have a known size: Spark broadcasts them if small, and a large source stays spread out.
    limits = scratch.keep(adaptive_limits(measured).withColumnsRenamed({"lang": "_lang", "source": "_source"}), "limits")
    return (
        measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop("_lang", "_source", "limits")
    )


def keep_good(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``documents`` that pass, with their own columns."""
    rows = documents.select(F.struct("*").alias("document"), "text", "lang", "source")
    return judge(rows, scratch).where("kept").select("document.*")
