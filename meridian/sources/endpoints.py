"""Where the enrichment reads its tables and where it loads its result.

A source hands out the operational tables with their declared schemas; a
sink stamps a batch with one load time and appends or upserts it.  Parquet
folders, versioned file tables and JDBC databases are supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.warehouse import batch_load_time, stamp
from meridian.sources import jdbc
from meridian.sources.files import FileTable
from meridian.sources.tables import SCHEMAS, WAREHOUSE_SCHEMA, read_table

# The column each operational table is split on for parallel JDBC reads.
PARTITION_COLUMNS = {"place": "place_id", "hotel": "hotel_id", "hotel_rate_update": "update_id",
                     "warehouse_place_price": "place_id", "search_request": "request_id"}


class ParquetSource:
    """Tables stored as ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


class JdbcSource:
    """Tables in a relational database, read in parallel ranges of their id column.

    Every table is read once per job and cached, so all stages see one
    snapshot of the database.
    """

    def __init__(self, spark: SparkSession, conn: jdbc.Connection, num_partitions: int | None = None):
        self.spark, self.conn, self.num_partitions = spark, conn, num_partitions
        self._cache: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = jdbc.read_jdbc(self.spark, self.conn, name, SCHEMAS[name],
                                partition_column=PARTITION_COLUMNS.get(name),
                                num_partitions=self.num_partitions)
            self._cache[name] = df.persist()
        return self._cache[name]


class FileTableSink:
    """A versioned Parquet table; loads are published atomically and write their batch only."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = FileTable(spark, location, WAREHOUSE_SCHEMA)

    def next_load_time(self) -> int:
        """A load time after all earlier ones; the table is only read if it does not note the last."""
        noted = self.table.notes().get("loaded_at")
        if noted is None:
            return batch_load_time(self.table.read() if self.table.exists() else None)
        return max(batch_load_time(None), noted + 1)

    def load(self, batch: DataFrame, keys=("place_id",), mode: str = "upsert") -> str:
        load_time = self.next_load_time()
        stamped, notes = stamp(batch, load_time), {"loaded_at": load_time}
        if mode == "upsert":
            return self.table.upsert(stamped, list(keys), notes)
        if mode == "append":
            return self.table.append(stamped, notes=notes)
        raise ValueError(f"unknown load mode {mode!r}")


class JdbcSink:
    """A database table; upserts are staged and applied in one transaction."""

    def __init__(self, conn: jdbc.Connection, table: str, column_types: str | None = None):
        self.conn, self.table, self.column_types = conn, table, column_types

    def _latest_load_us(self, spark: SparkSession) -> int | None:
        try:
            row = (spark.read.format("jdbc").options(**self.conn.options())
                   .option("query", f"SELECT MAX(loaded_at) AS m FROM {jdbc.quote(self.table)}").load()
                   .select(F.unix_micros(F.col("m").cast("timestamp")).alias("m")).first())
        except Exception:
            return None
        return row["m"] if row else None

    def load(self, batch: DataFrame, keys=("place_id",), mode: str = "upsert") -> None:
        spark = batch.sparkSession
        latest = self._latest_load_us(spark)
        load_time = batch_load_time(None)
        if latest is not None and latest >= load_time:
            load_time = latest + 1
        stamped = stamp(batch, load_time)
        if mode == "upsert":
            jdbc.upsert_jdbc(stamped, self.conn, self.table, list(keys), self.column_types)
        elif mode == "append":
            jdbc.append_jdbc(stamped, self.conn, self.table, self.column_types)
        else:
            raise ValueError(f"unknown load mode {mode!r}")
