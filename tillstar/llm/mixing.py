"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight
(Efraimidis and Spirakis). A source first contributes all its documents as
often as they fit its target in full; what then remains is filled with the
documents of the smallest keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.quality import SPACES, SYMBOLS, WORD_BREAK
from tillstar.scratch import Scratch

SOURCE_WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
MIX_SHARE = 1.5
#: A source is repeated at most so often.
MAX_EPOCHS = 2
#: Keys are sorted in so many ranges of each source.
KEY_RANGES = 4096


def word_count(text: Column | str) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, WORD_BREAK))).cast("long")


def quality_weight(text: Column | str) -> Column:
    """From 0.05 to 1: less for texts with many symbols."""
    text = F.coalesce(text, F.lit(""))
    return F.greatest(F.lit(0.05), 1 - 5 * F.regexp_count(text, F.lit(SYMBOLS)) / F.greatest(F.length(text), F.lit(1)))


def targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Share ``MIX_SHARE`` of all words by weight. No source gets more than
    ``MAX_EPOCHS`` times its size; what it can't use goes to the others."""
    left, result = MIX_SHARE * sum(sizes), [0.0] * len(sizes)
    sharing = [i for i, size in enumerate(sizes) if size]
    while sharing:
        unit = left / sum(weights[i] for i in sharing)
        full = [i for i in sharing if unit * weights[i] > MAX_EPOCHS * sizes[i]]
        for i in full or sharing:
            result[i] = float(MAX_EPOCHS * sizes[i]) if full else unit * weights[i]
            left -= result[i]
        sharing = [i for i in sharing if i not in full] if full else []
    return result


def mix(rows: DataFrame, scratch: Scratch, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to ``rows``.

    ``rows`` has ``text``, ``source``, ``doc_id`` and any column named
    ``document``; ``text`` is dropped. Sources are taken by code point, null
    last, with the weights 3, 1, 2 in turn. The list of sources, one row each,
    is the only thing that the driver gathers. Keys depend on ids, texts and
    seed alone, so a rerun takes the same documents. Repeated rows have equal
    keys; where the target falls among them, about the right share is taken.
    Documents without words take nothing.

    Documents are neither moved nor sorted. Word counts per range of keys show
    which range a source's target falls in, the keys of that range show where,
    and each document then compares its own key with that limit.
    """
    drawn = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    key = F.pow(drawn, 1 / quality_weight("text"))
    measured = {"size": word_count("text"), "_key": key, "_range": F.floor((1 - F.col("_key")) * KEY_RANGES)}
    keyed = rows
    for name, value in measured.items():
        keyed = keyed.withColumn(name, value)
    limits = F.broadcast(_limits(scratch.keep(keyed.select("source", "size", "_key", "_range"), "keys"), scratch))
    # Rows of one key are told apart by where they lie, which stays the same when a task is run again.
    lot = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) / F.lit(float(1 << 20))
    at_limit = (F.col("_key") == F.col("last_key")) & (F.col("_lot") < F.col("share"))
    within = (F.col("_range") < F.col("last_range")) | (F.col("_range") == F.col("last_range")) & ((F.col("_key") > F.col("last_key")) | at_limit)
    dealt = keyed.withColumn("_lot", lot).join(limits, F.col("source").eqNullSafe(F.col("_source")))
    copies = F.col("epochs") + within.cast("int")
    results = [c for c in rows.columns if c != "text"] + ["size", "source_size", "target", "copies"]
    return dealt.withColumn("copies", copies).select(results).withColumn("taken", F.col("size") * F.col("copies"))


def _limits(keyed: DataFrame, scratch: Scratch) -> DataFrame:
    """For each source its size, target and full epochs, and the last key that the
    rest of the target takes, with the share of the rows that have it."""
    ranges = scratch.keep(keyed.groupBy("source", "_range").agg(F.sum("size").alias("words")), "ranges")
    by_source = ranges.groupBy("source").agg(F.sum("words").alias("words")).collect()
    by_source.sort(key=lambda row: (row.source is None, row.source or ""))
    sizes = [row.words for row in by_source]
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sizes))]
    plan = [
        (row.source, size, target, int(target // size) if size else 0)
        for row, size, target in zip(by_source, sizes, targets(sizes, weights), strict=True)
    ]
    planned = keyed.sparkSession.createDataFrame(plan, "_source string, source_size long, target double, epochs int")
    planned = planned.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    of_source = F.col("source").eqNullSafe(F.col("_source"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(F.broadcast(planned), of_source)
    cut = placed.where("before <= rest and rest < before + words").select("_source", F.col("_range").alias("last_range"), "before", "rest")
    same_key = keyed.join(F.broadcast(cut), of_source & (F.col("_range") == F.col("last_range"))).groupBy("_source", "_key", "before", "rest")
    higher = Window.partitionBy("_source").orderBy(F.desc("_key")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum("words").over(higher), F.lit(0))
    single = (F.col("words") / 2 <= F.col("left")).cast("double")
    share = F.when((F.col("rows") == 1) | (F.col("words") == 0), single).otherwise(F.col("left") / F.col("words"))
    reached = same_key.agg(F.sum("size").alias("words"), F.count("*").alias("rows")).withColumn("left", left).withColumn("share", share)
    last = reached.where("share > 0").groupBy("_source").agg(F.min(F.struct("_key", "share")).alias("last"))
    limits = _joined(_joined(planned, cut.select("_source", "last_range")), last)
    # Keys are at most 1, so that none passes a last key of 2.
    named = {"last_range": F.coalesce("last_range", F.lit(-1)), "last_key": F.coalesce("last._key", F.lit(2.0)), "share": F.coalesce("last.share", F.lit(0.0))}
    return scratch.keep(limits.withColumns(named).drop("last", "rest"), "limits")


def _joined(limits: DataFrame, more: DataFrame) -> DataFrame:
    """Add columns to the one row of each source, also to that without a name."""
    more = more.withColumnRenamed("_source", "_same")
    return limits.join(F.broadcast(more), F.col("_source").eqNullSafe(F.col("_same")), "left").drop("_same")


def mixed(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``documents`` that the mix takes, each as often as it does."""
    rows = documents.select(F.struct("*").alias("document"), "doc_id", "text", "source")
    taken = mix(rows, scratch).where("taken > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
