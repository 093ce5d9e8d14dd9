"""Keep the facts current from landed feeds read as streams.

Each micro-batch is cleaned and deduplicated like the batch facts, joined to
the static dimensions, and merged into the stored fact with ``foreachBatch``:
the merge keeps, per key, the later-collected row (with the fact's tie
rule).  That merge is idempotent and order-free, so a micro-batch replayed
after a restart from the checkpoint changes nothing, and rows may arrive in
any order or batch size.  A batch rewrites only the months it touches; as rows
arrive in no order, a micro-batch takes many files by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmart.operators import facts
from marketmart.operators.cleaning import prepare_price_batch
from marketmart.settings import Settings
from marketmart.sinks.store import TableStore

PRICE_TABLE = "fact_daily_price"
INDICATOR_TABLE = "fact_economic_indicator"


def upsert_price_batch(store: TableStore, bars: DataFrame, dim_symbol: DataFrame,
                       dim_date: DataFrame, settings: Settings) -> None:
    """Merge one batch of landed bars into the stored price fact."""
    raw = prepare_price_batch(bars, settings.run_ts)
    keyed = facts.keyed_prices(raw, dim_symbol, dim_date, settings.max_dim_broadcast_rows)
    store.upsert(PRICE_TABLE, facts.price_fact_rows(keyed), facts.merge_price_facts)


def upsert_indicator_batch(store: TableStore, observations: DataFrame, dim_indicator: DataFrame,
                           dim_date: DataFrame, settings: Settings) -> None:
    """Merge one batch of landed observations into the stored indicator fact."""
    raw = facts.raw_indicator_batch(observations)
    keyed = facts.keyed_indicators(raw, dim_indicator, dim_date, settings.max_dim_broadcast_rows)
    store.upsert(INDICATOR_TABLE, facts.indicator_fact_rows(keyed), facts.merge_indicator_facts)


def read_price_fact(store: TableStore) -> DataFrame:
    """The upserted price fact."""
    return store.read(PRICE_TABLE)


def read_indicator_fact(store: TableStore) -> DataFrame:
    """The upserted indicator fact."""
    return store.read(INDICATOR_TABLE)


def _stream_source(spark: SparkSession, source_path: str, schema: StructType,
                   files_per_trigger: int) -> DataFrame:
    """A streaming reader over a landed dataset: a folder of files, or one file
    (read through its parent folder with a file-name filter)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source_path)


def _run(spark: SparkSession, source_path: str, schema: StructType, checkpoint: str,
         handle, files_per_trigger: int) -> None:
    stream = _stream_source(spark, source_path, schema, files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda batch, _epoch: handle(batch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def price_stream_upsert(spark: SparkSession, source_path: str, schema: StructType,
                        store: TableStore, dim_symbol: DataFrame, dim_date: DataFrame,
                        checkpoint: str, settings: Settings, files_per_trigger: int = 1000) -> None:
    """Stream landed bars from ``source_path`` into the stored price fact.

    Runs until the files present have been processed (``availableNow``); a
    rerun with the same checkpoint resumes where the last one stopped.
    """
    _run(spark, source_path, schema, checkpoint,
         lambda batch: upsert_price_batch(store, batch, dim_symbol, dim_date, settings),
         files_per_trigger)


def indicator_stream_upsert(spark: SparkSession, source_path: str, schema: StructType,
                            store: TableStore, dim_indicator: DataFrame, dim_date: DataFrame,
                            checkpoint: str, settings: Settings,
                            files_per_trigger: int = 1000) -> None:
    """Stream landed observations from ``source_path`` into the stored indicator fact."""
    _run(spark, source_path, schema, checkpoint,
         lambda batch: upsert_indicator_batch(store, batch, dim_indicator, dim_date, settings),
         files_per_trigger)
