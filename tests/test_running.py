"""Running sums and positions over several ranges agree with a plain loop."""

import random

from sheaf.operators.running import dense_positions, running_sums_before


def test_sums_match_a_plain_loop(spark):
    rng = random.Random(7)
    keys = rng.sample(range(10**12), 3000)
    rows = [(k, rng.choice([None, 0, 1, 5, 1000])) for k in keys]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    want, acc = {}, 0
    for k, v in sorted(rows):
        want[k] = acc
        acc += v or 0
    for range_rows in (500, 10_000):
        found = running_sums_before(df, ["k"], ["v"], range_rows).collect()
        assert {r.k: r.v_before for r in found} == want


def test_dense_positions_follow_the_order(spark):
    keys = [5, -3, 10**15, 42, 0]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r.k: r.position for r in dense_positions(df, ["k"]).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
