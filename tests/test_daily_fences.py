import bisect
import collections
import datetime as dt

import pytest

from ledgerlens.plans import daily_fences as DF
from ledgerlens.plans.typed import typed_lines
from tests.support import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quartiles_stay_within_their_rank_error(spark, scale, tmp_path):
    base = data_dir(scale)
    by_day = collections.defaultdict(list)
    for r in DF.daily_values(typed_lines(spark, base)).collect():
        by_day[r["column_name"], r["day"]].append(r["value"])
    got = {(r["column_name"], r["day"]): r for r in DF.daily_price_fences(spark, base, str(tmp_path)).collect()}
    assert set(got) == set(by_day)
    for (column, day), r in got.items():
        window = sorted(v for k in range(1, 31) for v in by_day.get((column, day - dt.timedelta(k)), []) if v is not None)
        assert (r["n"], r["lines"]) == (len(window), len(by_day[column, day]))
        if not window:
            assert (r["q1"], r["q3"], r["lower"], r["upper"], r["flagged"]) == (None, None, None, None, 0)
            continue
        for q, value in ((0.25, r["q1"]), (0.75, r["q3"])):
            low, high = bisect.bisect_left(window, value), bisect.bisect_right(window, value) - 1
            rank, error = q * (len(window) - 1), 1 + 0.01 * len(window)
            assert low <= high and low - error <= rank <= high + error, (column, day, q)
        assert r["lower"] == r["q1"] - 3 * (r["q3"] - r["q1"]) and r["upper"] == r["q3"] + 3 * (r["q3"] - r["q1"])
        assert r["flagged"] == sum(v is not None and not r["lower"] <= v <= r["upper"] for v in by_day[column, day])
