"""From raw dump lines to revisions.

A history dump is a sequence of text lines per file.  The rules, applied to
the lines of each file in line order:

* every line containing ``<revision>`` opens one revision (single-line and
  cut-off revisions included);
* a revision owns its lines up to its ``</revision>`` line, else up to the
  next opening or the end of the file;
* its title is the text of the last ``<title>...</title>`` on an earlier
  line of the same file - titles are not reset at ``</page>``;
* its username, IP address and comment are the texts of
  ``<username>``, ``<ip>`` and ``<comment>`` elements opened and closed on
  one of its lines; hidden (``deleted="deleted"``) and multi-line elements
  give nothing;
* text is kept exactly as written: entities stay escaped, nothing is trimmed.

:func:`extract_revisions` implements these rules with one bucketed window
pass (see :mod:`editscope.operators.ordered`) and one aggregation per
revision, so no file is ever processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscope.functions import dump_contributor, first_tag_text, revert_flag
from editscope.operators.ordered import DEFAULT_BLOCK, Carry, carry_forward

REVISIONS_SCHEMA = (
    "source_file string, rev_seq bigint, article_title string, "
    "username string, ip string, comment string"
)


def saved_time(line: Column) -> Column:
    """The line's ``<timestamp>``; null if it has none or no valid one."""
    return F.try_to_timestamp(first_tag_text(line, "timestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def line_features(
    lines: DataFrame, extra: tuple[str, ...] = (), file_marks: bool = False, identity: bool = False,
    times: bool = False,
) -> DataFrame:
    """Per line: opening / closing flags and the element texts the rules read.

    Lines that carry none of them are dropped before any shuffle.  ``extra``
    columns are passed through; ``file_marks`` also keeps ``<page>`` and
    ``</mediawiki>`` lines (flags ``is_page``, ``is_end``) and each file's
    first line, for file audits.  ``identity`` also reads the revision's own
    id, its parent's id and the hash of its text, and ``times`` the time it
    was saved.
    """
    ln = F.col("line")
    marks = [ln.contains("<page>").alias("is_page"), ln.contains("</mediawiki>").alias("is_end")] if file_marks else []
    if identity:
        # On a line that holds a whole revision its id stands between the opening tag and the contributor.
        head = F.substring_index(F.substring_index(ln, "<revision>", -1), "<contributor", 1)
        marks += [
            first_tag_text(head, "id").alias("own_id"),
            ln.contains("<contributor").alias("at_contributor"),
            first_tag_text(ln, "parentid").alias("parent_id"),
            first_tag_text(ln, "sha1").alias("sha1"),
        ]
    if times:
        marks.append(saved_time(ln).alias("saved_at"))
    feats = lines.select(
        "file_name",
        "line_no",
        *extra,
        ln.contains("<revision>").alias("is_open"),
        ln.contains("</revision>").alias("is_close"),
        # A line that closes one revision and then opens the next leaves the new one open.
        (ln.contains("</revision>") & ~(ln.contains("<revision>") & ln.rlike("(?s)<revision>(?!.*</revision>)")))
        .alias("ends_last"),
        first_tag_text(ln, "title").alias("title"),
        first_tag_text(ln, "username").alias("username"),
        first_tag_text(ln, "ip").alias("ip"),
        first_tag_text(ln, "comment").alias("comment"),
        *marks,
    )
    keep = (
        F.col("is_open") | F.col("is_close") | F.col("title").isNotNull()
        | F.col("username").isNotNull() | F.col("ip").isNotNull() | F.col("comment").isNotNull()
    )
    if file_marks:
        # the first line keeps a file without any tag of interest in the audit
        keep = keep | F.col("is_page") | F.col("is_end") | (F.col("line_no") == 1)
    if identity:
        keep = (
            keep | F.col("at_contributor") | F.col("own_id").isNotNull()
            | F.col("parent_id").isNotNull() | F.col("sha1").isNotNull()
        )
    if times:
        keep = keep | F.col("saved_at").isNotNull()
    return feats.filter(keep)


def assign_lines(
    feats: DataFrame,
    block_size: int = DEFAULT_BLOCK,
    block_col: str | None = None,
    levels: int | None = None,
) -> DataFrame:
    """Line features with the revision each line belongs to.

    Adds ``open_ln`` (position of the revision's opening line), ``open_seq``
    (its 1-based number in the file), ``close_before`` (last closing line
    above) and ``title_before`` (last title above).
    """
    here = F.struct(block_col, "line_no") if block_col else F.col("line_no")
    filled = carry_forward(
        feats,
        ["file_name"],
        "line_no",
        [
            Carry("open_ln", F.when(F.col("is_open"), here), "last"),
            Carry("open_seq", F.when(F.col("is_open"), F.lit(1)), "count"),
            Carry("close_before", F.when(F.col("ends_last"), here), "last_before"),
            Carry("title_before", F.col("title"), "last_before"),
        ],
        block_size,
        block_col,
        levels,
    )
    if block_col:
        # Positions restart in every block: compare (block, position) pairs.
        filled = filled.withColumn("line_no", F.struct(block_col, "line_no"))
    return filled


def revisions_from_lines(assigned: DataFrame, identity: bool = False, times: bool = False) -> DataFrame:
    """Aggregate assigned lines into one row per revision (see :func:`extract_revisions`)."""
    member = assigned.filter(
        F.col("open_ln").isNotNull()
        & (F.col("close_before").isNull() | (F.col("close_before") < F.col("open_ln")))
    )
    at_open = F.col("line_no") == F.col("open_ln")

    def last_of(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("line_no")))

    more, own = [], []
    if identity:
        id_line = F.when(F.col("own_id").isNotNull(), F.col("line_no"))
        more = [
            F.min_by("own_id", id_line).alias("own_id"),
            F.min(id_line).alias("id_line"),
            F.min(F.when(F.col("at_contributor"), F.col("line_no"))).alias("contributor_line"),
            last_of("parent_id").alias("parent_id"),
            last_of("sha1").alias("sha1"),
        ]
        # An id below the contributor's opening tag is the contributor's.
        before = F.col("contributor_line").isNull() | (F.col("id_line") <= F.col("contributor_line"))
        own = [
            F.when(before, F.nullif("own_id", F.lit(""))).alias("revision_id"),
            F.nullif("parent_id", F.lit("")).alias("parent_id"),
            F.nullif("sha1", F.lit("")).alias("sha1"),
        ]
    if times:
        more.append(last_of("saved_at").alias("saved_at"))
        own.append("saved_at")
    return member.groupBy("file_name", "open_ln").agg(
        F.max(F.when(at_open, F.col("open_seq"))).alias("rev_seq"),
        F.max(F.when(at_open, F.col("title_before"))).alias("article_title"),
        last_of("username").alias("username"),
        last_of("ip").alias("ip"),
        last_of("comment").alias("comment"),
        *more,
    ).select(
        F.col("file_name").alias("source_file"),
        F.col("rev_seq").cast("bigint").alias("rev_seq"),
        "article_title",
        "username",
        "ip",
        "comment",
        *own,
    )


def extract_revisions(
    lines: DataFrame,
    block_size: int = DEFAULT_BLOCK,
    block_col: str | None = None,
    levels: int | None = None,
    identity: bool = False,
    times: bool = False,
) -> DataFrame:
    """One row per revision: ``source_file, rev_seq, article_title, username, ip, comment``.

    With ``identity`` also ``revision_id, parent_id, sha1`` (null where the
    dump has none or an empty one), with ``times`` also ``saved_at``.

    ``rev_seq`` is the 1-based position of the revision among its file's
    revisions in line order; ``article_title`` is NULL for revisions before
    any title.  ``line_no`` only has to increase along a file; with
    ``block_col`` (see :func:`editscope.sources.textfiles.read_text_splits`)
    it only has to increase within each block.
    """
    feats = line_features(lines, (block_col,) if block_col else (), identity=identity, times=times)
    return revisions_from_lines(assign_lines(feats, block_size, block_col, levels), identity, times)


def revision_titles(lines: DataFrame, block_size: int = DEFAULT_BLOCK, block_col: str | None = None) -> DataFrame:
    """The title of every revision, one row per opening line: ``file_name, article_title``.

    Equivalent to projecting :func:`extract_revisions` to its titles, but
    only title and opening lines are shuffled and only the title is carried,
    since every opening line is exactly one revision.
    """
    ln = F.col("line")
    extra = (block_col,) if block_col else ()
    feats = lines.select(
        "file_name", "line_no", *extra,
        ln.contains("<revision>").alias("is_open"),
        first_tag_text(ln, "title").alias("title"),
    ).filter(F.col("is_open") | F.col("title").isNotNull())
    filled = carry_forward(
        feats, ["file_name"], "line_no", [Carry("title_before", F.col("title"), "last_before")],
        block_size, block_col,
    )
    return filled.filter("is_open").select("file_name", F.col("title_before").alias("article_title"))


def batch_view(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per-title revision counts and the dump's latest ``<timestamp>``, from one scan.

    Returns ``article_title, edit_count, latest_ts``: one row per title with
    at least one revision, plus one row with a NULL title (``edit_count``
    0) collecting the timestamp lines.  ``latest_ts`` is the latest
    timestamp among the lines grouped into a row, so the maximum over the
    whole view is the dump's latest timestamp (single-line revisions keep
    theirs on their title's row).  Timestamp lines ride along the title
    carry and are reduced to one maximum per task before the final shuffle,
    so the dump is read once for both the batch counts and the speed layer's
    cut-off.
    """
    ln = F.col("line")
    ts = saved_time(ln)
    feats = lines.select(
        "file_name", "line_no",
        ln.contains("<revision>").alias("is_open"),
        first_tag_text(ln, "title").alias("title"),
        ts.alias("ts"),
    ).filter(F.col("is_open") | F.col("title").isNotNull() | F.col("ts").isNotNull())
    filled = carry_forward(
        feats, ["file_name"], "line_no", [Carry("title_before", F.col("title"), "last_before")], block_size
    )
    counted = F.col("is_open") & (F.length("title_before") > 0)
    key = F.when(counted, F.col("title_before"))
    return (
        filled.filter(counted | F.col("ts").isNotNull())
        .groupBy(key.alias("article_title"))
        .agg(F.count_if(counted).alias("edit_count"), F.max("ts").alias("latest_ts"))
    )


def revision_flags(revisions: DataFrame) -> DataFrame:
    """Per revision: the contributor identity and the 0/1 revert flag."""
    return revisions.select(
        "source_file",
        "rev_seq",
        dump_contributor("username", "ip").alias("contributor"),
        revert_flag("comment").alias("is_revert"),
    )


def legacy_comment_flags(revisions: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Revision flags with comment carry-over between revisions (compatibility mode).

    Walking a file's revisions in order, a contributor-less revision with a
    comment makes that comment pending (replacing an older pending one); an
    attributed revision without a comment of its own uses the pending
    comment, and every attributed revision clears it.  Pending comments do
    not cross files.  Only attributed revisions are returned, since only
    they are counted.
    """
    who = dump_contributor("username", "ip")
    event = (
        F.when(who.isNotNull(), F.struct(F.lit(True).alias("reset"), F.lit(None).cast("string").alias("comment")))
        .when(F.col("comment").isNotNull(), F.struct(F.lit(False).alias("reset"), F.col("comment").alias("comment")))
    )
    filled = carry_forward(
        revisions.withColumn("contributor", who),
        ["source_file"],
        "rev_seq",
        [Carry("pending", event, "last_before")],
        block_size,
    )
    pending = F.when(~F.col("pending.reset"), F.col("pending.comment"))
    return filled.filter(F.col("contributor").isNotNull()).select(
        "source_file",
        "rev_seq",
        "contributor",
        revert_flag(F.coalesce(F.col("comment"), pending)).alias("is_revert"),
    )


def dump_file_summary(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per dump file: pages, opened and closed revisions, unattributed revisions, completeness.

    Every kept line is grouped with the revision opened last above it (lines
    before the first revision form their own group); one aggregation per
    group gives both the revision's contributor and the line counts, and a
    second sums the groups per file - one path through the plan, so the dump
    is read once.
    """
    assigned = assign_lines(line_features(lines, file_marks=True), block_size)
    member = F.col("open_ln").isNotNull() & (
        F.col("close_before").isNull() | (F.col("close_before") < F.col("open_ln"))
    )

    def last_member(c: str):
        return F.max_by(F.col(c), F.when(member & F.col(c).isNotNull(), F.col("line_no")))

    groups = assigned.groupBy("file_name", "open_ln").agg(
        F.count_if("is_page").alias("pages"),
        F.count_if("is_open").alias("revisions"),
        F.count_if("is_close").alias("closed_revisions"),
        F.bool_or("is_end").alias("complete"),
        last_member("username").alias("username"),
        last_member("ip").alias("ip"),
    )
    unattributed = F.col("open_ln").isNotNull() & dump_contributor("username", "ip").isNull()
    return groups.groupBy("file_name").agg(
        F.sum("pages").cast("bigint").alias("pages"),
        F.sum("revisions").cast("bigint").alias("revisions"),
        F.sum("closed_revisions").cast("bigint").alias("closed_revisions"),
        F.count_if(unattributed).cast("bigint").alias("unattributed"),
        F.bool_or("complete").alias("complete"),
    )
