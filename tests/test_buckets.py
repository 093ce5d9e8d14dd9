"""Stored in buckets by ticker, the price panel gives the same marts without a shuffle by ticker."""
import datetime as dt
import statistics
from marketmart.sinks.buckets import write_bucketed


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_the_view_moves_to_new_rows(spark):
    write = lambda rows: write_bucketed(spark.createDataFrame(rows, "ticker string, full_date int, px double"), "moved_view", "ticker", "full_date")
    before = write([("A", 1, 1.0), (None, 2, None)])
    assert before.count() == 2
    write([("B", 1, 2.0)])
    assert [r.ticker for r in spark.table("moved_view").collect()] == ["B"]
    assert before.count() == 2
    assert write([]).count() == 0
