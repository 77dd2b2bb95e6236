"""Properties: results do not depend on how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vesta.operators.dedup import latest_per_key
from vesta.operators.ordered import positions

ROWS = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 9), st.integers(0, 3)),
                min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, parts=st.integers(1, 6))
def test_latest_per_key_is_partitioning_independent(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, ts int, v int")
    a = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["ts"]).collect())
    b = sorted(tuple(r) for r in latest_per_key(df.repartition(parts), ["k"], ["ts"]).collect())
    want = {}
    for k, ts, v in rows:
        if k not in want or (ts, v) > want[k]:
            want[k] = (ts, v)
    assert a == b == sorted((k, ts, v) for k, (ts, v) in want.items())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, parts=st.integers(1, 6))
def test_positions_are_partitioning_independent(spark, rows, parts):
    indexed = [(g, v, i) for i, (g, v, _) in enumerate(rows)]
    df = spark.createDataFrame(indexed, "g int, v int, id int")
    got = {r.id: r._pos for r in positions(df.repartition(parts), ["v", "id"], ["g"],
                                           n_ranges=parts).collect()}
    for g in {x[0] for x in indexed}:
        ordered = sorted((v, i) for gg, v, i in indexed if gg == g)
        assert [got[i] for _, i in ordered] == list(range(len(ordered)))
