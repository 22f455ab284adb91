"""Property tests: the distributed dump parser against a brute-force walk of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from editscope.operators import articles, dump

TITLES = ["Alpha", "R&amp;D", "Talk:Beta", "alpha", "Gamma "]
USERS = ["Ada", "Lin", "TidyBot", ""]
IPS = ["192.0.2.7", "2001:db8::1"]
COMMENTS = ["Reverted spam", "rv ", "rv", "typo", "fix harv error", ""]

line_kind = st.sampled_from(
    ["page", "title", "open", "close", "user", "ip", "hidden", "comment", "comment_open", "comment_end",
     "single", "noise", "end"]
)


def render(kind: str, draw_index: int) -> str:
    pick = draw_index
    if kind == "page":
        return "  <page>"
    if kind == "title":
        return f"    <title>{TITLES[pick % len(TITLES)]}</title>"
    if kind == "open":
        return "    <revision>"
    if kind == "close":
        return "    </revision>"
    if kind == "user":
        return f"        <username>{USERS[pick % len(USERS)]}</username>"
    if kind == "ip":
        return f"        <ip>{IPS[pick % len(IPS)]}</ip>"
    if kind == "hidden":
        return '      <contributor deleted="deleted" />'
    if kind == "comment":
        return f"      <comment>{COMMENTS[pick % len(COMMENTS)]}</comment>"
    if kind == "comment_open":
        return "      <comment>revert started"
    if kind == "comment_end":
        return "and ended</comment>"
    if kind == "single":
        return (f"    <revision><contributor><username>{USERS[pick % len(USERS)]}</username></contributor>"
                f"<comment>{COMMENTS[pick % len(COMMENTS)]}</comment></revision>")
    if kind == "end":
        return "</mediawiki>"
    return "      <model>wikitext</model>"


def brute_force(files: dict[str, list[str]]) -> list[tuple]:
    """Walk each file line by line, exactly as the rules read."""
    def tag(line, name):
        m = re.search(f"<{name}>(.*?)</{name}>", line, re.S)
        return m.group(1) if m else None

    out = []
    for name, lines in files.items():
        title, seq, current = None, 0, None
        for line in lines:
            if "<revision>" in line:
                if current is not None:
                    out.append(current)
                seq += 1
                current = [name, seq, title, None, None, None]
            if current is not None:
                for i, t in ((3, "username"), (4, "ip"), (5, "comment")):
                    v = tag(line, t)
                    if v is not None:
                        current[i] = v
                if "</revision>" in line:
                    out.append(current)
                    current = None
            t = tag(line, "title")
            if t is not None:
                title = t
        if current is not None:
            out.append(current)
    return sorted(tuple(r) for r in out)


files_strategy = st.dictionaries(
    st.sampled_from(["f1.xml", "f2.xml", "f3.xml"]),
    st.lists(st.tuples(line_kind, st.integers(0, 20)), min_size=0, max_size=60),
    min_size=1,
    max_size=3,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=files_strategy, block=st.integers(1, 9))
def test_parser_matches_brute_force(spark, files, block):
    text = {name: [render(k, i) for k, i in lines] for name, lines in files.items()}
    rows = [(name, n + 1, line) for name, lines in text.items() for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = sorted(tuple(r) for r in dump.extract_revisions(df, block_size=block).collect())
    assert got == brute_force(text)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=files_strategy)
def test_bucket_and_tier_laws(spark, files):
    text = {name: [render(k, i) for k, i in lines] for name, lines in files.items()}
    rows = [(name, n + 1, line) for name, lines in text.items() for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    counts = articles.article_edit_counts(dump.extract_revisions(df, block_size=4)).cache()
    n = counts.count()
    assert sum(r.article_count for r in articles.edit_distribution(counts).collect()) == n
    tiers = {r.tier: r.article_count for r in articles.tier_counts(counts).collect()}
    assert sum(tiers.values()) == n and len(tiers) == 4
    assert tiers["extreme"] + tiers["high"] + tiers["medium"] == articles.storm_candidates(counts).count()
    counts.unpersist()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=files_strategy, block=st.integers(1, 9))
def test_title_path_matches_full_revisions(spark, files, block):
    text = {name: [render(k, i) for k, i in lines] for name, lines in files.items()}
    rows = [(name, n + 1, line) for name, lines in text.items() for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    lean = articles.article_edit_counts(dump.revision_titles(df, block_size=block))
    full = articles.article_edit_counts(dump.extract_revisions(df, block_size=block))
    assert sorted(lean.collect()) == sorted(full.collect())
