"""Property test: strict part-line reading against a plain-Python reading of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from editscope.operators import part_lines

ALPHABET = ["a", "B", " ", "\t", "\r", "-", "+", "0", "1", "9", ".", "e", '"']


def read_count_line(line: str):
    body = line.strip(" \t\r\n")
    parts = body.split("\t")
    if len(parts) != 2:
        return None, None, "fields"
    title, count = parts
    if title == "":
        return title, None, "title"
    if not re.fullmatch(r" *-?[0-9]+ *", count) or not -(2 ** 63) <= int(count) < 2 ** 63:
        return title, None, "count"
    return title, int(count), None


lines = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=14), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=lines)
def test_strict_count_lines_match_python(spark, texts):
    rows = [("p", i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "part_file string, line_no bigint, line string")
    got = {r.line_no: (r.reason, r.edit_count if r.reason is None else None)
           for r in part_lines.checked_count_lines(df).collect()}
    for i, text in enumerate(texts):
        title, count, reason = read_count_line(text)
        assert got[i + 1] == (reason, count), repr(text)


def read_contributor_line(line: str):
    parts = line.strip(" \t\r\n").split("\t")
    if len(parts) != 3:
        return "fields", None
    name, edits, reverts = parts

    def as_int(text):
        if re.fullmatch(r" *-?[0-9]+ *", text) and -(2 ** 63) <= int(text) < 2 ** 63:
            return int(text)
        return None

    if name == "":
        return "name", None
    if as_int(edits) is None:
        return "edits", None
    if as_int(reverts) is None:
        return "reverts", None
    return None, (name, as_int(edits), as_int(reverts))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=lines)
def test_strict_contributor_lines_match_python(spark, texts):
    rows = [("p", i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "part_file string, line_no bigint, line string")
    got = {}
    for r in part_lines.checked_contributor_lines(df).collect():
        got[r.line_no] = (r.reason, None if r.reason else (r.contributor, r.edits, r.reverts))
    for i, text in enumerate(texts):
        assert got[i + 1] == read_contributor_line(text), repr(text)
