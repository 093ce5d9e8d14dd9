"""Fixed schemas of the ten warehouse tables.

Measures are doubles (not decimals) so that returns keep full precision;
timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype(), nullable) for name, dtype, nullable in fields])


S, L, D, B, DT, TS = StringType, LongType, DoubleType, BooleanType, DateType, TimestampType

TABLE_SCHEMAS: dict[str, StructType] = {
    "raw_universe": _schema(
        ("ticker", S, True), ("company_name", S, True), ("sector", S, True), ("market", S, True),
        ("index_source", S, True), ("weight", D, True), ("source", S, False),
        ("collected_at", TS, False)),
    "raw_daily_price": _schema(
        ("symbol", S, True), ("date", DT, True), ("open", D, True), ("high", D, True),
        ("low", D, True), ("close", D, True), ("adj_close", D, True), ("volume", L, True),
        ("source", S, False), ("collected_at", TS, False)),
    "raw_economic_indicator": _schema(
        ("indicator_code", S, True), ("date", DT, True), ("value", D, True), ("source", S, False),
        ("collected_at", TS, False)),
    "dim_date": _schema(
        ("date_key", L, False), ("full_date", DT, False), ("year", L, False),
        ("quarter", L, False), ("month", L, False), ("day_of_week", S, False),
        ("is_trading_day", B, False)),
    "dim_symbol": _schema(
        ("symbol_key", L, False), ("ticker", S, False), ("company_name", S, True),
        ("sector", S, True), ("market", S, False)),
    "dim_indicator": _schema(
        ("indicator_key", L, False), ("indicator_code", S, False), ("indicator_name", S, False),
        ("source", S, False), ("unit", S, True)),
    "fact_daily_price": _schema(
        ("date_key", L, False), ("symbol_key", L, False), ("open_price", D, True),
        ("high_price", D, True), ("low_price", D, True), ("close_price", D, True),
        ("adj_close", D, True), ("volume", L, True), ("collected_at", TS, True),
        ("loaded_at", TS, False)),
    "fact_economic_indicator": _schema(
        ("date_key", L, False), ("indicator_key", L, False), ("value", D, False),
        ("collected_at", TS, True), ("loaded_at", TS, False)),
    "pipeline_execution_log": _schema(
        ("log_id", S, False), ("execution_id", S, False), ("stage", S, False),
        ("status", S, False), ("record_count", L, True), ("error_message", S, True),
        ("started_at", TS, False), ("ended_at", TS, True)),
    "data_quality_log": _schema(
        ("check_id", S, False), ("execution_id", S, False), ("check_type", S, False),
        ("target_table", S, False), ("target_field", S, True), ("result", S, False),
        ("detail", S, True), ("bad_count", L, True), ("checked_at", TS, False)),
}
