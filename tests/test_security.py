"""Market row security (entitlements and users made up for the test)."""

import tempfile

import pytest

from lineledger.plans import analysis
from tests.support import line, write_source


@pytest.fixture(scope="module")
def source(spark):
    folder = tempfile.mkdtemp(prefix="security-")
    lines = [
        line(1, 1, 1, "2016-05-01", "Same Day", 1, 1, 100, 0, 100, 10, 1),
        line(2, 2, 2, "2016-05-02", "First Class", 1, 1, 50, 0, 50, 5, 0, market="USCA "),
        line(3, 3, 3, "2016-05-03", "First Class", 1, 1, 70, 0, 70, 7, 0, market="LATAM"),
        line(4, 4, 4, "2016-05-03", "First Class", 1, 1, 70, 0, 70, 7, 0, market="Pacific Asia"),
    ]
    access = [("boss@example.test", "Europe  "), ("BOSS@example.test ", "latam"), ("other@example.test", None),
              ("other@example.test", "Atlantis"), ("spaced@example.test", "Pacific  Asia")]
    return write_source(spark, folder, lines, access=access)


def rows(df):
    return {r.market: (r.net_sales, r.late_rate) for r in df.collect()}


def test_executive_sees_all(spark, source):
    assert set(rows(analysis.market_secure_view(spark, source, role="Executive"))) == {"Europe", "USCA", "LATAM", "Pacific Asia"}


def test_manager_sees_mapped_markets(spark, source):
    exec_rows = rows(analysis.market_secure_view(spark, source, role="Executive"))
    mine = rows(analysis.market_secure_view(spark, source, user="boss@example.test", role="MarketManager"))
    assert set(mine) == {"Europe", "LATAM"}
    assert all(mine[m] == exec_rows[m] for m in mine)


def test_unmapped_or_unknown_sees_nothing(spark, source):
    assert analysis.market_secure_view(spark, source, user="other@example.test", role="MarketManager").count() == 0
    assert analysis.market_secure_view(spark, source, user="spaced@example.test", role="MarketManager").count() == 0
    assert analysis.market_secure_view(spark, source, user="nobody@example.test", role="MarketManager").count() == 0
    assert analysis.market_secure_view(spark, source, user="boss@example.test", role="Viewer").count() == 0
