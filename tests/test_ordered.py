"""carry_forward and positions against plain Python over random sequences."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from editscope.operators.ordered import Carry, carry_forward

values = st.lists(st.one_of(st.none(), st.integers(-5, 50)), min_size=0, max_size=40)


def expected(seq):
    out, last, seen, total = [], None, 0, 0
    for v in seq:
        before_last, before_total = last, total
        if v is not None:
            last, seen, total = v, seen + 1, total + v
        out.append((last, before_last, seen, before_total))
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seqs=st.dictionaries(st.sampled_from(["a", "b", "c"]), values, min_size=1, max_size=3),
       block=st.integers(1, 5), levels=st.integers(1, 3))
def test_carry_forward_matches_a_sequential_walk(spark, seqs, block, levels):
    rows = [(k, i * 3 + 1, v) for k, seq in seqs.items() for i, v in enumerate(seq)]
    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint")
    v = F.col("v")
    out = carry_forward(df, ["k"], "pos", [
        Carry("last", v, "last"), Carry("before", v, "last_before"),
        Carry("count", v, "count"), Carry("sum_before", v, "sum_before"),
    ], block_size=block, levels=levels)
    got = {(r.k, r.pos): (r["last"], r.before, r["count"], r.sum_before) for r in out.collect()}
    for k, seq in seqs.items():
        for i, want in enumerate(expected(seq)):
            assert got[(k, i * 3 + 1)] == want
    assert len(got) == len(rows)
