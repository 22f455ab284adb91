"""The filter audit against a walk through every order, document by document."""

from __future__ import annotations

import math
import re
from itertools import permutations

import pytest

from editscope.llm import filter_audit

DOCS = "doc_id bigint, text string, lang string, A string, part string, good string, digest string"


def _rows():
    plain = " ".join(f"word{i}" for i in range(120))
    return [
        (1, plain, "en"), (2, plain, "de"), (3, plain, "en"), (3, plain, "en"), (4, None, "en"), (5, "", None), (6, "", ""),
        (7, "SHOUT " * 200, "en"), (8, "a b\tc\x0bd", "de"), (9, "100% of " + plain, "de"), (10, "x " * 5000, "fr"), (None, plain, "fr"),
        (11, "É" * 9 + "A", "fr"), (12, "É" * 8 + "AA", "fr"), (2, plain, "de"), (13, " ".join(f"w{i % 80}" for i in range(100)), "de"),
        (14, " ".join(f"w{i % 79}" for i in range(100)), "de"),
    ]


def _expected(rows, good, toxic):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", math.inf), math.inf if i is None else i)
    fails = []
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": (math.inf if i is None else i) > first[text],
        }
        fails.append((lang or "", {f for f, bad in failed.items() if bad}, i in good, i in toxic))
    out = {}
    for part in {f[0] for f in fails}:
        mine = [f for f in fails if f[0] == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                removed_by[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(f in d[1] for d in mine) - len(gone), sum(d[1] == {f} for d in mine),
                    sum(d[2] for d in gone), sum(d[3] for d in gone), f,
                ]
        for (p, _, _), row in out.items():
            if p == part:
                row[6] = removed_by[row[6]]
    return {k: tuple(v) for k, v in out.items()}


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 0, 1), (3, None, 0), (7, 1, None), (99, 1, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")


def test_every_order_and_step(spark, labels):
    docs = spark.createDataFrame([(*r, "own", "columns", "of", "the table") for r in _rows()], DOCS).repartition(3)
    got = filter_audit.audit_filters(filter_audit.failed_filters(docs, labels), "ABCDE").collect()
    want = _expected(_rows(), {1, 2, 7}, {2, 3})
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want
    assert len(got) == len(want) == 120 * 5 * 4


def test_an_empty_table_gives_no_rows(spark, labels):
    docs = spark.createDataFrame([], DOCS)
    assert filter_audit.audit_filters(filter_audit.failed_filters(docs, labels), "ABCDE").count() == 0
