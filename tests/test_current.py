"""The table of current readings against a plain merge of small invented loads."""

import datetime as dt
import math
import random

from hydrofeed.sinks.current import merge_current, read_current
from hydrofeed.sources import MEASURE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 22)


def test_loads_in_any_order_give_the_same_table(spark, tmp_path):
    r = random.Random(6)
    rows = [(r.randint(1, 3), T0 + dt.timedelta(hours=r.randrange(4)), r.choice([None, -1.0, 2.5, 7.0, math.nan]), T0 + dt.timedelta(days=r.randrange(5))) for _ in range(60)]
    expected = {}
    for point, at, value, received in rows:
        expected.setdefault((point, at), []).append((received, value is not None, math.isnan(value or 0), value if value == value else 0, value))
    expected = {(*key, str(max(v, key=lambda x: (x[0], x[1], x[2], x[3] or 0 if x[1] else 0))[4]), max(v, key=lambda x: x[0])[0], min(v, key=lambda x: x[0])[0], key[1].date())
                for key, v in expected.items()}
    loads = [rows[:20], rows[20:45], rows[45:]]
    for name, order in (("a", (0, 1, 2)), ("b", (2, 0, 1, 0))):
        for load in order:
            merge_current(spark.createDataFrame(loads[load], MEASURE_SCHEMA), str(tmp_path / name))
        found = [tuple(x) for x in read_current(spark, str(tmp_path / name)).collect()]
        assert {(*f[:2], str(f[2]), *f[3:]) for f in found} == expected and len(found) == len(expected)


def test_other_days_are_left_as_they_are(spark, tmp_path):
    target = tmp_path / "t"
    merge_current(spark.createDataFrame([(1, T0, 1.0, T0), (1, T0 + dt.timedelta(days=1), 1.0, T0)], MEASURE_SCHEMA), str(target))
    before = sorted(p.name for p in (target / "day=2024-01-01").glob("*.parquet"))
    merge_current(spark.createDataFrame([(1, T0 + dt.timedelta(days=1), None, T0 + dt.timedelta(days=2))], MEASURE_SCHEMA), str(target))
    assert sorted(p.name for p in (target / "day=2024-01-01").glob("*.parquet")) == before
    assert [x.calculated_measure for x in read_current(spark, str(target)).orderBy("measure_datetime").collect()] == [1.0, None]
