"""Companies whose price history goes on under a new ticker.

The old and the new ticker move alike for a while, whatever their price level. Tickers meet on
fingerprints of a few successive returns. Single returns agree by chance, above all between cheap
shares that move by whole cents, so they name no pairs. Not every day needs a fingerprint: a draw
by date picks some, at least one in every stretch that is long enough, and the same for all tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.operators.joins import broadcast_if_small
from marketmart.sinks.store import cut_lineage, cut_lineage_counted

MIN_COMMON_RETURNS = 20
EQUAL_RETURNS = 1e-9
#: Successive returns in one fingerprint.
STRETCH = 3
#: Most rows of pairs that are sent to all tasks.
MAX_BROADCAST_ROWS = 500_000


def _with_drawn(stretches: DataFrame, further: int) -> DataFrame:
    """Returns with ``stretch`` left where it is drawn.

    Each row draws the stretch with the least hash of its date from its own and those of the
    ``further`` rows before it.  Where two tickers agree on that many rows, they draw the same one.
    """
    w = Window.partitionBy("ticker").orderBy("full_date")
    drawn = (stretches.withColumn("lot", F.when(F.col("moved") & ~F.exists("stretch.places", F.isnull), F.xxhash64("full_date")))
             .withColumn("least", F.min("lot").over(w.rowsBetween(-further, 0)))
             .withColumn("drawn", F.max("least").over(w.rowsBetween(0, further)) == F.col("lot")))
    return drawn.select("ticker", "full_date", "previous", "change", F.when(F.col("drawn"), F.col("stretch")).alias("stretch"))


def ticker_succession(prices: DataFrame, min_returns: int = MIN_COMMON_RETURNS) -> DataFrame:
    """Pairs of tickers with equal returns over at least ``min_returns`` successive dates of both.

    ``prices`` has ticker, full_date and a positive px, one row per ticker and date.  Returns whose
    relative difference is below EQUAL_RETURNS are equal; a stretch in which no price moves doesn't
    count.  Returns old_ticker (the one that begins earlier, ties by code point), new_ticker,
    switch_date (first date of the new one), common_days and joined_days.
    """
    w = Window.partitionBy("ticker").orderBy("full_date")
    length = min(STRETCH, max(min_returns, 1))
    # Cells are wider than the allowed difference and come in two layers, half a cell apart, so
    # that equal returns share a cell in one of them; a fingerprint is made for every choice of layers.
    at = F.ln("change") / (4 * EQUAL_RETURNS)
    days = [(F.lag(at, k).over(w), F.lag("previous", k).over(w)) for k in range(length)]
    moved = F.greatest(*[F.abs(F.lag("change", k).over(w) - 1) for k in range(length)], F.lit(0.0)) > EQUAL_RETURNS
    stretches = prices.select("ticker", "full_date", F.lag("full_date").over(w).alias("previous"), (F.col("px") / F.lag("px").over(w)).alias("change")).select(
        "*", F.struct(F.array(*[place for place, _ in days]).alias("places"), F.array(*[day for _, day in days]).alias("dates")).alias("stretch"), moved.alias("moved"))
    returns = cut_lineage(_with_drawn(stretches, max(min_returns, length) - length), "returns")
    layers = F.explode(F.array(*[F.array(*[F.lit((choice >> k) % 2 / 2) for k in range(length)]) for choice in range(1 << length)]))
    marks = (returns.where("stretch IS NOT NULL").select("ticker", "full_date", "stretch.*", layers.alias("layers"))
             .select("ticker", "full_date", F.xxhash64("dates", "layers", F.zip_with("places", "layers", lambda x, y: F.floor(x + y))).alias("mark")))
    shared = marks.groupBy("full_date", "mark").agg(F.array_sort(F.collect_set("ticker")).alias("tickers")).where(F.size("tickers") > 1)
    pairs = (shared.select("tickers", F.posexplode("tickers").alias("i", "a"))
             .select("a", F.explode(F.slice("tickers", F.col("i") + 2, F.size("tickers"))).alias("b")).distinct())
    pairs, count = cut_lineage_counted(pairs, "ticker-pairs")

    # Both tickers of a pair lie in one window, where a date of both has two rows, a before b.
    members = broadcast_if_small(pairs.select("a", "b", F.explode(F.array("a", "b")).alias("ticker")), MAX_BROADCAST_ROWS, 2 * count)
    by_date = Window.partitionBy("a", "b").orderBy("full_date", "ticker")
    both = returns.select("ticker", "full_date", "previous", "change").join(members, "ticker").select(
        "*", *[F.lag(name).over(by_date).alias(f"a_{name}") for name in ("full_date", "previous", "change")]).where("full_date = a_full_date")
    same = (F.coalesce(F.col("a_previous") == F.col("previous"), F.lit(False))
            & F.coalesce(F.abs(F.col("a_change") / F.col("change") - 1) < EQUAL_RETURNS, F.lit(False)))
    runs = both.withColumn("same", same).withColumn("breaks", F.count_if(~F.col("same")).over(by_date)).groupBy("a", "b", "breaks").agg(
        F.count(F.lit(1)).alias("days"), F.count_if("same").alias("length"), F.max(F.when(F.col("same"), F.abs(F.col("a_change") - 1))).alias("moved"))
    alike = runs.groupBy("a", "b").agg(
        F.sum("days").alias("common_days"), F.bool_or((F.col("length") >= min_returns) & (F.col("moved") > EQUAL_RETURNS)).alias("alike")).where("alike")
    life = returns.groupBy("ticker").agg(F.min("full_date").alias("first"), F.count(F.lit(1)).alias("days"))
    found = (alike.join(life.select(F.col("ticker").alias("a"), F.struct("first", "ticker", "days").alias("one")), "a")
             .join(life.select(F.col("ticker").alias("b"), F.struct("first", "ticker", "days").alias("two")), "b")
             .withColumns({"old": F.least("one", "two"), "new": F.greatest("one", "two")}))
    return found.select(F.col("old.ticker").alias("old_ticker"), F.col("new.ticker").alias("new_ticker"), F.col("new.first").alias("switch_date"),
                        "common_days", (F.col("old.days") + F.col("new.days") - F.col("common_days")).alias("joined_days"))
