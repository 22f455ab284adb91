"""Column expressions for the business rules shared by every job."""

from editscope.functions.rules import (
    BUCKET_LABELS,
    TIER_LABELS,
    contention_tier,
    dump_contributor,
    edit_bucket,
    feed_contributor,
    first_tag_text,
    is_anonymous_name,
    is_bot_name,
    parse_float32,
    parse_int64,
    revert_flag,
    revert_pct,
    revert_ratio,
    strip_line,
    xml_escape,
)

__all__ = [
    "BUCKET_LABELS",
    "TIER_LABELS",
    "contention_tier",
    "dump_contributor",
    "edit_bucket",
    "feed_contributor",
    "first_tag_text",
    "is_anonymous_name",
    "is_bot_name",
    "parse_float32",
    "parse_int64",
    "revert_flag",
    "revert_pct",
    "revert_ratio",
    "strip_line",
    "xml_escape",
]
