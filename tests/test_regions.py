"""Late rates per region and month against values worked out by hand (lines made up for the test)."""

import tempfile

from lineledger.plans import periods
from tests.support import line, write_source


def test_an_order_counts_once_in_three_months(spark):
    rows = [
        line(1, 1, 1, "2016-01-05", "Same Day", 1, 1, 10, 0, 10, 1, 1),
        line(2, 2, 1, "2016-02-05", "Same Day", 1, 1, 10, 0, 10, 1, 0),
        line(3, 1, 1, "2016-02-06", "Same Day", 1, 1, 10, 0, 10, 1, 0),  # order 1 again, on time
        line(4, 3, 1, "2016-04-01", "Same Day", 1, 1, 10, 0, 10, 1, 0),
    ]
    source = write_source(spark, tempfile.mkdtemp(prefix="regions-"), rows)
    found = {r.year_month: (r.late_rate, r.late_rate_3m) for r in periods.late_rate_by_region_month(spark, source).collect()}
    assert sorted(found.values(), key=str) == sorted([(1.0, 1.0), (None, 0.5), (None, 0.5), (None, None)], key=str)
