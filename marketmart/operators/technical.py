"""Technical indicators of a ticker's price history: RSI and MACD.

Both are recursions over the prices in date order. A ticker has at most one price per
calendar day, so each group handed to pandas is bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RSI_PERIOD = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9


def relative_strength(prices: pd.Series) -> pd.Series:
    """RSI from the first price with a full period of changes; NaN where nothing moved."""
    change = prices.diff().iloc[1:]

    def smoothed(part: pd.Series) -> pd.Series:
        start = part.iloc[RSI_PERIOD - 1:].copy()
        if len(start):
            start.iloc[0] = part.iloc[:RSI_PERIOD].mean()
        return start.ewm(alpha=1 / RSI_PERIOD, adjust=False).mean()

    gain, loss = smoothed(change.clip(lower=0)), smoothed((-change).clip(lower=0))
    return 100 * gain / (gain + loss).replace(0, np.nan)


def moving_average(values: pd.Series, span: int) -> pd.Series:
    """Exponential moving average that begins at the first value."""
    return values.ewm(span=span, adjust=False).mean()


def technical_indicators(panel: DataFrame) -> DataFrame:
    """RSI, MACD and MACD_SIGNAL per ticker and date, from the first date each is defined.

    Days without an effective price are left out of the history.
    """
    def of_ticker(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        macd = (moving_average(rows["px"], MACD_FAST) - moving_average(rows["px"], MACD_SLOW)).iloc[MACD_SLOW - 1:]
        series = {"RSI": relative_strength(rows["px"]), "MACD": macd,
                  "MACD_SIGNAL": moving_average(macd, MACD_SIGNAL).iloc[MACD_SIGNAL - 1:]}
        return pd.concat([rows.loc[values.index, ["ticker", "date"]].assign(indicator_type=name, value=values)
                          for name, values in series.items()])

    return (panel.where("px IS NOT NULL").selectExpr("ticker", "full_date AS date", "px").groupBy("ticker")
            .applyInPandas(of_ticker, "ticker string, date date, indicator_type string, value double"))
