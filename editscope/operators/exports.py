"""Two exports of the same history compared, revision by revision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.functions import dump_contributor

#: Fields compared, in the order they are reported.
COMPARED = ("title", "contributor", "comment", "sha1")


def compare_exports(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Revisions that are not the same in both exports: ``revision_id, change, article_title, changed_fields``.

    Both inputs come from :func:`editscope.operators.dump.extract_revisions`
    with ``identity``.  ``change`` is ``added``, ``removed`` or ``changed``.
    Revisions without an id are ignored, and of those that share an id within
    an export the first one counts.  Both exports meet in a single
    aggregation by revision id, so neither is joined or sorted as a whole.
    """
    def fields(revisions: DataFrame, side: str) -> DataFrame:
        return revisions.filter(F.col("revision_id").isNotNull()).select(
            "revision_id", F.lit(side).alias("side"),
            F.struct(
                "source_file", "rev_seq", F.nullif("article_title", F.lit("")).alias("title"),
                dump_contributor("username", "ip").alias("contributor"), "comment", "sha1",
            ).alias("revision"),
        )

    def first(side: str):
        return F.min(F.when(F.col("side") == side, F.col("revision"))).alias(side)

    both = fields(earlier, "earlier").unionByName(fields(later, "later")).groupBy("revision_id").agg(first("earlier"), first("later"))
    in_both = F.col("earlier").isNotNull() & F.col("later").isNotNull()
    changed = F.array_compact(F.array(*(
        F.when(in_both & ~F.col(f"earlier.{name}").eqNullSafe(F.col(f"later.{name}")), F.lit(name)) for name in COMPARED
    )))
    change = F.when(F.col("earlier").isNull(), "added").when(F.col("later").isNull(), "removed").otherwise("changed")
    title = F.when(F.col("later").isNotNull(), F.col("later.title")).otherwise(F.col("earlier.title"))
    return both.select(
        "revision_id", change.alias("change"), title.alias("article_title"), changed.alias("changed_fields")
    ).filter((F.col("change") != "changed") | (F.size("changed_fields") > 0))
