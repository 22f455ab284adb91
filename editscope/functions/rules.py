"""Business rules as Spark column expressions.

All functions return :class:`pyspark.sql.Column` objects built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation;
none of them is a Python UDF.  They accept column names or columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Edit-count histogram labels, in the order the report lists them.
BUCKET_LABELS = ("1-10 edits", "11-100 edits", "101-1000 edits", "Over 1000 edits")

# Contention tiers from most to least contended.
TIER_LABELS = ("extreme", "high", "medium", "low")

# Lower bounds (exclusive) of the medium, high and extreme tiers; also the
# storm threshold is the medium bound.
STORM_THRESHOLD = 1000
TIER_BOUNDS = (1000, 5000, 10000)

# Substrings that mark an edit summary as a revert; the space after "rv"
# is part of the marker.
REVERT_MARKERS = ("revert", "rv ")

# Characters stripped from both ends of a part-file line before it is split.
LINE_WHITESPACE = " \t\r\n"

# An integer field: optional minus sign and digits, surrounding spaces allowed.
# \z is the very end; $ would also match before a final carriage return.
INT64_PATTERN = r"^ *-?[0-9]+ *\z"

# A decimal field: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, surrounding spaces allowed.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(line: ColumnOrName) -> Column:
    """Remove spaces, tabs, carriage returns and newlines from both ends."""
    return F.btrim(_col(line), F.lit(LINE_WHITESPACE))


def parse_int64(text: ColumnOrName) -> Column:
    """Strict integer parse: ``-?[0-9]+`` with optional surrounding spaces.

    Anything else, including decimals and values beyond 64 bits, is NULL.
    """
    t = _col(text)
    return F.when(t.rlike(INT64_PATTERN), F.trim(t).try_cast("bigint"))


def parse_float32(text: ColumnOrName) -> Column:
    """Parse a finite decimal number (scientific form allowed) as FLOAT.

    ``NaN``, infinities, overflow and non-numeric text give NULL.
    """
    t = _col(text)
    v = F.trim(t).try_cast("float")
    return F.when(t.rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def first_tag_text(line: ColumnOrName, tag: str) -> Column:
    """Text inside the first ``<tag>...</tag>`` opened and closed on the line.

    NULL when the line holds no complete element.  The cheap substring test
    guards the regular expression so most lines never reach it.
    """
    ln = _col(line)
    pattern = f"(?s)<{tag}>(.*?)</{tag}>"
    return F.when(ln.contains(f"<{tag}>") & ln.rlike(pattern), F.regexp_extract(ln, pattern, 1))


def revert_flag(comment: ColumnOrName) -> Column:
    """1 if the lower-cased comment contains a revert marker, else 0.

    A NULL comment gives 0.  Nothing is trimmed, so ``"rv"`` and ``"rvv"``
    do not count while ``"fix harv error"`` does.
    """
    low = F.lower(_col(comment))
    hit = F.lit(False)
    for marker in REVERT_MARKERS:
        hit = hit | low.contains(marker)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def dump_contributor(username: ColumnOrName, ip: ColumnOrName) -> Column:
    """Contributor of a dump revision: the username, else ``IP:`` plus the address.

    Hidden, empty or missing identities give NULL.
    """
    u, i = _col(username), _col(ip)
    return (
        F.when(u.isNotNull() & (F.length(u) > 0), u)
        .when(i.isNotNull() & (F.length(i) > 0), F.concat(F.lit("IP:"), i))
    )


def feed_contributor(username: ColumnOrName, ip: ColumnOrName) -> Column:
    """Contributor of a feed record: username as given, else ``IP:`` plus ip."""
    return F.coalesce(_col(username), F.concat(F.lit("IP:"), _col(ip)))


def is_bot_name(name: ColumnOrName) -> Column:
    """True for names containing ``Bot`` or ``bot``; ``BOT`` is not a bot."""
    return _col(name).rlike("[Bb]ot")


def is_anonymous_name(name: ColumnOrName) -> Column:
    """True for anonymous editors, whose names start with ``IP:`` (case-sensitive)."""
    return _col(name).startswith("IP:")


def revert_ratio(reverts: ColumnOrName, edits: ColumnOrName) -> Column:
    """Reverts over edits as a 32-bit float, NULL when edits is 0.

    Both counts are first rounded to float32, as a float division would;
    the quotient of two float32 values computed in double and rounded back
    equals the float32 quotient.
    """
    r = _col(reverts).cast("float").cast("double")
    e = _col(edits).cast("float").cast("double")
    return F.try_divide(r, e).cast("float")


def revert_pct(reverts: ColumnOrName, edits: ColumnOrName) -> Column:
    """100 x reverts / edits, rounded half away from zero to two decimals.

    Computed exactly in integer arithmetic from the counts, so 21 of 160
    gives 13.13.  NULL when edits is 0 or either count is NULL.
    """
    r = _col(reverts).cast("decimal(38,0)")
    e = _col(edits).cast("decimal(38,0)")
    num = F.abs(r) * F.lit(20000) + F.abs(e)
    den = F.abs(e) * F.lit(2)
    # (num - num mod den) is a multiple of den, so this division is exact.
    hundredths = (num - F.pmod(num, den)) / den
    sign = F.signum(r) * F.signum(e)
    return F.when(e != 0, (sign * hundredths.cast("double")) / F.lit(100.0))


def edit_bucket(edit_count: ColumnOrName) -> Column:
    """Histogram bucket; NULL, zero and negative counts fall into the top bucket."""
    c = _col(edit_count)
    return (
        F.when(c.between(1, 10), F.lit(BUCKET_LABELS[0]))
        .when(c.between(11, 100), F.lit(BUCKET_LABELS[1]))
        .when(c.between(101, 1000), F.lit(BUCKET_LABELS[2]))
        .otherwise(F.lit(BUCKET_LABELS[3]))
    )


def contention_tier(edit_count: ColumnOrName) -> Column:
    """Contention tier; a count of 0 or NULL has no tier, negatives are ``low``."""
    c = _col(edit_count)
    low, mid, high = TIER_BOUNDS
    return (
        F.when(c > high, F.lit(TIER_LABELS[0]))
        .when(c > mid, F.lit(TIER_LABELS[1]))
        .when(c > low, F.lit(TIER_LABELS[2]))
        .when(c != 0, F.lit(TIER_LABELS[3]))
    )


def xml_escape(text: ColumnOrName) -> Column:
    """Write text as the dump does: ``&``, ``<``, ``>`` and ``"`` as entities."""
    t = _col(text)
    t = F.replace(t, F.lit("&"), F.lit("&amp;"))
    t = F.replace(t, F.lit("<"), F.lit("&lt;"))
    t = F.replace(t, F.lit(">"), F.lit("&gt;"))
    return F.replace(t, F.lit('"'), F.lit("&quot;"))
