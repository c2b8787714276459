"""Find credentials in text, with few false alarms.

A pattern proposes candidates; a random forest, trained from labelled findings,
then tells keys and passwords from checksums, paths, card numbers and long
words. It looks at a candidate's length, its changes between kinds of
characters, how much of it dictionary words cover, whether it is part of a
path, and the words beside it. All steps are SQL functions or Spark's own
learning library, so no row passes through Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text beside a candidate that count as its neighbours.
NEARBY = 40
#: Labelled findings that the forest learns from.
TRAINING_ROWS = 20_000
TREES, DEPTH = 40, 8

#: Words that names of files, hosts and variables are often made of.
DICTIONARY = (
    "about account admin after also and api app auth back base build cache case class client code com common config "
    "content core count data date day default dev doc documents down edit email end error event example file files find "
    "first folder for form from get group head help home host html http image img index info input item java json key "
    "last lib line link list local log login mail main make map media menu message model module name net new news next "
    "node not number object old one open option order org out output page part path photo plan post price print process "
    "product project public query read release report request resource response result road root route run sample save "
    "script search section server service session set show site size source spark src start state static status store "
    "street string style system table tag task team temp test text that the theme this time title token tool top type "
    "update upload url use user util value version video view web week wide will with word work world www year"
).split()
SECRET_WORDS = "api.?key|auth|bearer|credential|passw|private|pwd|secret|token"
OTHER_WORDS = "card|checksum|commit|digest|hash|id|invoice|md5|order|phone|revision|sha|tel|uuid|version"

#: Whatever is assigned to a name like those of secrets: all between quotes, or
#: all up to white space but for closing punctuation.
_ASSIGNED = (
    r"(?<=[=:>]\s{0,3}[\"']?)(?<=(?i:" + SECRET_WORDS + r")[\w.-]{0,20}[\"'\]]{0,2}\s{0,3}[=:]{1,2}>?\s{0,3}[\"']?)"
    r"(?:(?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|[^\s\"'=:>]\S*(?<![.,;\"')\]}>]))"
)
#: At least 12 characters in a row that keys are made of, with a digit. An equals
#: sign ends a name before it, or pads a key.
_KEY_LIKE = r"(?<![\w+/.-])(?=[A-Za-z_+/.-]{0,64}[0-9])[\w+/.-]{12,}(?:={1,2}(?![\w+/=]))?"
_EITHER = f"(?:{_ASSIGNED}|{_KEY_LIKE})"
#: A candidate; its groups are the text before and after it.
CANDIDATE = rf"(?s)(?={_EITHER})(?<=(.{{{NEARBY}}}|\A.{{0,{NEARBY - 1}}})){_EITHER}(?=(.{{0,{NEARBY}}}))"

FEATURES = ["length", "changes", "covered", "digits", "variety", "in_path", "near_secret", "near_other", "assigned"]


def candidates(rows: DataFrame) -> DataFrame:
    """Replace column ``text`` of ``rows`` with one row for each place of a
    candidate in it: ``candidate``, and the text ``before`` and ``after`` it.
    Null and empty texts have none."""
    others = [c for c in rows.columns if c != "text"]
    some = rows.where(F.col("text").rlike(_EITHER))
    parts = [F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(group)) for group in range(3)]
    places = F.arrays_zip(*(part.alias(name) for part, name in zip(parts, ["candidate", "before", "after"], strict=True)))
    return some.select(*others, F.inline(places).alias("candidate", "before", "after"))


def _described(found: DataFrame) -> DataFrame:
    value, length = F.col("candidate"), F.length("candidate")
    lower, before = F.lower(value), F.lower(F.coalesce("before", F.lit("")))
    changes = "(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"
    words = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    return found.withColumns(
        {
            "length": length.cast("double"),
            "changes": F.regexp_count(value, F.lit(changes)) / length,
            "covered": 1 - F.length(F.regexp_replace(lower, words, "")) / length,
            "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
            "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
            "in_path": (value.contains("/") & value.rlike(r"[./-]\w+[./-]") | before.rlike(r"[/\\.@]$")).cast("double"),
            "near_secret": (before.rlike(SECRET_WORDS)).cast("double"),
            "near_other": (before.rlike(rf"\b({OTHER_WORDS})\b")).cast("double"),
            "assigned": (before.rlike(r"[=:]\s*[\"']?$")).cast("double"),
        }
    )


def train(labelled: DataFrame) -> PipelineModel:
    """Learn from findings (candidate, before, label: 1 for a real secret).

    Of more than ``TRAINING_ROWS``, those with the least hash are used. Findings
    without a label or candidate teach nothing; at least one must remain.
    """
    usable = labelled.where("label is not null and candidate <> ''")
    some = usable.orderBy(F.xxhash64("candidate", "before"), "label").limit(TRAINING_ROWS)
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=5)
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]
    return Pipeline(stages=stages).fit(_described(some).withColumn("label", F.col("label").cast("double")))


def find(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Candidates of ``rows`` that the forest takes for secrets, with their
    ``score``. A value that a text has in several places is judged at each and
    returned once, with its highest score. Other columns of ``rows`` are carried
    along; they must not share names with the features."""
    others = [c for c in rows.columns if c != "text"]
    one = rows.select(F.struct(F.monotonically_increasing_id().alias("row"), *others).alias("of"), "text")
    scored = model.transform(_described(candidates(one)))
    secret = scored.withColumn("score", vector_to_array("probability")[1]).where("score >= 0.5")
    best = secret.groupBy(F.col("of.row"), "candidate").agg(F.any_value("of").alias("of"), F.max(F.struct("score", "before", "after")).alias("best"))
    return best.select(*(F.col("of")[c].alias(c) for c in others), "candidate", "best.before", "best.after", "best.score")
