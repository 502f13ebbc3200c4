"""The left interval join: inclusive window, every matching pair, null keys padded."""

import datetime as dt

from logweave.operators.joins import interval_left_join


def test_interval_left_join_boundaries(spark):
    # Keys and times made up for the test: window edges, a late row, a null key and a null time.
    def t(h, m=0, s=0):
        return dt.datetime(2024, 1, 1, h, m, s)

    left = spark.createDataFrame([(1, t(10)), (2, t(10)), (3, t(11)), (None, t(10)), (4, None)], "lk int, lt timestamp")
    right = spark.createDataFrame([(1, t(9)), (1, t(11)), (1, t(11, 0, 1)), (3, t(10, 30)), (3, t(10, 50))],
                                  "rk int, rt timestamp")
    out = interval_left_join(left, right, "lk", "rk", "lt", "rt", dt.timedelta(hours=1))
    got = sorted(((r["lk"], r["lt"], r["rt"]) for r in out.collect()), key=str)
    want = sorted([(1, t(10), t(9)), (1, t(10), t(11)), (2, t(10), None), (3, t(11), t(10, 30)),
                   (3, t(11), t(10, 50)), (None, t(10), None), (4, None, None)], key=str)
    assert got == want
