"""The risk that an edit will be undone, from what is known when it is saved.

An edit is described by its own fields, by the record of its contributor and by
the record of its comment: how many earlier edits had the same one, and how
many of these had been undone by then.  A logistic regression weighs them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscope.functions import is_anonymous_name, revert_flag
from editscope.operators.ordered import Carry, carry_forward

FEATURES = [
    "no_comment", "comment_length", "section_comment", "reverts", "anonymous",
    "contributor_edits", "contributor_undone", "comment_edits", "comment_undone",
]
#: Seconds of a contributor's or comment's record that one task works through.
BLOCK = 30 * 86400


def edits_and_fates(placed: DataFrame, fate: DataFrame) -> DataFrame:
    """Edits with a time, and when the first exact revert undid them: ``revision_id, contributor, comment, at, undone_at``.

    ``placed`` comes from :func:`editscope.operators.page_history.page_positions`
    (with times and comments), ``fate`` has ``revision_id, survival_seconds``.
    """
    at = F.unix_seconds("saved_at")
    return placed.filter("saved_at IS NOT NULL").join(fate, "revision_id").select(
        "revision_id", F.coalesce("contributor", F.lit("")).alias("contributor"), F.lower(F.coalesce("comment", F.lit(""))).alias("comment"),
        at.alias("at"), (at + F.col("survival_seconds")).alias("undone_at"),
    )


def _record(edits: DataFrame, key: str) -> DataFrame:
    """Earlier edits with the same ``key`` and how many of them had been undone, at each moment that it was used.

    Edits and their undoing are counted by moment, and the counts summed along
    time in blocks, so a comment that a third of all edits share is no hot spot.
    """
    events = F.array(
        F.struct(F.col("at").alias("moment"), F.lit(1).alias("edits"), F.lit(0).alias("undone")),
        F.struct(F.col("undone_at").alias("moment"), F.lit(0).alias("edits"), F.lit(1).alias("undone")),
    )
    moments = edits.select(key, F.inline(events)).filter("moment IS NOT NULL").groupBy(key, "moment").agg(
        F.sum("edits").alias("edits"), F.sum("undone").alias("undone")
    )
    before = [Carry(f"{key}_edits", F.col("edits"), "sum_before"), Carry(f"{key}_undone", F.col("undone"), "sum_before")]
    return carry_forward(moments, [key], "moment", before, BLOCK).select(key, F.col("moment").alias("at"), f"{key}_edits", f"{key}_undone")


def known_before(edits: DataFrame) -> DataFrame:
    """``edits`` with ``FEATURES``, each from the edit itself or from events before it."""
    comment, usual = F.col("comment"), 0.05  # the share of undone edits that a new name or comment starts from

    def share(key: str) -> Column:
        return (F.col(f"{key}_undone") + usual * 5) / (F.col(f"{key}_edits") + 5)

    known = edits.join(_record(edits, "contributor"), ["contributor", "at"]).join(_record(edits, "comment"), ["comment", "at"])
    return known.select(
        "revision_id", "at", "undone_at",
        (comment == "").cast("double").alias("no_comment"), F.log1p(F.length(comment)).alias("comment_length"),
        comment.contains("/*").cast("double").alias("section_comment"),
        F.greatest(revert_flag(comment), comment.contains("undid").cast("int")).cast("double").alias("reverts"),
        is_anonymous_name("contributor").cast("double").alias("anonymous"),
        F.log1p("contributor_edits").alias("contributor_edits"), share("contributor").alias("contributor_undone"),
        F.log1p("comment_edits").alias("comment_edits"), share("comment").alias("comment_undone"),
    )


def score_edits(edits: DataFrame, since: datetime) -> DataFrame:
    """``revision_id, risk`` (0 to 1) of the edits from ``since`` on.

    The model learns from earlier edits only, and only from reverts made before
    ``since``.  Without earlier edits every risk is 0.
    """
    start = int(since.timestamp())
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(edits)
    past = vectors.filter(F.col("at") < start).select(
        "features", F.coalesce(F.col("undone_at") < start, F.lit(False)).cast("double").alias("label")
    )
    recent = vectors.filter(F.col("at") >= start)
    if past.isEmpty():
        return recent.select("revision_id", F.lit(0.0).alias("risk"))
    model = LogisticRegression(maxIter=50, regParam=1e-3).fit(past)
    return model.transform(recent).select("revision_id", vector_to_array("probability")[1].alias("risk"))
