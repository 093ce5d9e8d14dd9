"""Raw-table loads, table rebuilds and the two run logs.

Loads go through ``TableStore``: a replace commits a new version as one unit
or leaves the old one in place.  The logs are append-only.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.schemas import TABLE_SCHEMAS
from marketmart.sinks.store import LoadResult, TableStore

LOAD_COLUMNS = "table_name string, status string, rows bigint, rows_offered bigint, error string"
EXECUTION_LOG = "pipeline_execution_log"
QUALITY_LOG = "data_quality_log"
EXECUTION_LOG_SCHEMA = ("stage string, status string, record_count bigint, error_message string, "
                        "started_at timestamp, ended_at timestamp")


def new_execution_id() -> str:
    """A run id: 'run-' and 8 lower-case hex digits."""
    return f"run-{uuid.uuid4().hex[:8]}"


def load_full_refresh(store: TableStore, table: str, batch: DataFrame) -> LoadResult:
    """Replace a raw table with a prepared batch.

    An empty batch is 'skipped' and keeps the old contents; a failed write is
    returned as 'failure' and keeps them too.
    """
    return store.replace(table, batch, allow_empty=False)


def materialize_table(store: TableStore, table: str, result: DataFrame) -> int:
    """Rebuild a dimension or fact from its query; an empty result also
    replaces the table.  Returns the stored row count."""
    outcome = store.replace(table, result, allow_empty=True)
    if outcome.status != "success":
        raise RuntimeError(f"rebuild of {table} failed: {outcome.error}")
    return outcome.rows


def load_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """One row per load: table_name, status, rows, rows_offered, error."""
    return spark.createDataFrame([r.as_row() for r in results], LOAD_COLUMNS)


def reconcile(store: TableStore, result: LoadResult) -> DataFrame:
    """Rows offered against rows in the target after one load; a mismatch is only a
    warning (``consistent`` false), the load status stays as it was."""
    held = store.read(result.table_name).count() if store.exists(result.table_name) else 0
    return store.spark.createDataFrame(
        [(result.table_name, result.rows_offered, held, result.status,
          result.rows_offered == held)],
        "table_name string, rows_offered bigint, rows_written bigint, status string, "
        "consistent boolean")


def stage_records(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Stage records as a DataFrame of EXECUTION_LOG_SCHEMA."""
    return spark.createDataFrame(records, EXECUTION_LOG_SCHEMA)


def write_execution_log(store: TableStore, execution_id: str, records: DataFrame,
                        run_ts: dt.datetime) -> DataFrame:
    """Append stage records under the run id and return the appended rows.

    Null counts become 0, null start times the run time; each row gets a
    fresh identifier.  An empty record set appends nothing.
    """
    rows = records.select(
        F.expr("uuid()").alias("log_id"),
        F.lit(execution_id).alias("execution_id"),
        "stage", "status",
        F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"),
        "error_message",
        F.coalesce("started_at", F.lit(run_ts).cast("timestamp")).alias("started_at"),
        F.col("ended_at").cast("timestamp").alias("ended_at"),
    )
    if not records.isEmpty():
        store.append(EXECUTION_LOG, rows)
        return store.read_log(EXECUTION_LOG).filter(F.col("execution_id") == execution_id)
    return rows.limit(0)


def write_quality_log(store: TableStore, execution_id: str, checks: DataFrame,
                      checked_at: dt.datetime) -> DataFrame:
    """Append check results with the run id, an identifier each and one check time."""
    rows = checks.select(
        F.expr("uuid()").alias("check_id"),
        F.lit(execution_id).alias("execution_id"),
        "check_type", "target_table", "target_field", "result", "detail", "bad_count",
        F.lit(checked_at).cast("timestamp").alias("checked_at"),
    )
    if not checks.isEmpty():
        store.append(QUALITY_LOG, rows)
        return store.read_log(QUALITY_LOG).filter(F.col("execution_id") == execution_id)
    return rows.limit(0)


def init_tables(store: TableStore) -> list[str]:
    """Create every warehouse table that does not exist yet, empty, with its
    fixed schema; tables that exist are left alone, so it is safe to repeat.
    Returns the names created."""
    created = []
    for name, schema in TABLE_SCHEMAS.items():
        if not store.exists(name):
            store.replace(name, store.spark.createDataFrame([], schema), allow_empty=True)
            created.append(name)
    return created
