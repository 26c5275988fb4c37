"""Relational databases over JDBC: partitioned scans, appends and staged upserts.

Scans split the table into ``num_partitions`` ranges of a numeric column, so
executors read in parallel; Spark's JDBC reader also sends rows below the
lower bound and above the upper bound to the first and last ranges, so the
bounds only balance the work and never filter rows.  The declared schema is
applied through ``customSchema``.

The keyed upsert stages the batch under a table name no other run uses,
then deletes matching keys and inserts the batch in one transaction on a
connection opened on the Spark driver, and drops the staging table.  A
failure rolls the transaction back and leaves the target as it was.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Driver classes and URL schemes of the supported engines.
ENGINES = {
    "mysql": ("com.mysql.cj.jdbc.Driver", "jdbc:mysql://{host}:{port}/{database}"),
    "postgresql": ("org.postgresql.Driver", "jdbc:postgresql://{host}:{port}/{database}"),
}

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


@dataclass
class Connection:
    """Where a database is and how to log in; credentials travel as options."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    extra: dict = field(default_factory=dict)

    @classmethod
    def for_engine(cls, engine: str, host: str, port: int, database: str, **kw) -> "Connection":
        if engine not in ENGINES:
            raise ValueError(f"unsupported engine {engine!r}; use one of {sorted(ENGINES)}")
        driver, template = ENGINES[engine]
        return cls(url=template.format(host=host, port=port, database=database), driver=driver, **kw)

    def options(self) -> dict:
        opts = {"url": self.url, **self.extra}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        return opts


def quote(identifier: str) -> str:
    """Check that a name is a plain SQL identifier and return it.

    Plain identifiers need no quoting, and leaving them unquoted keeps each
    engine's own case folding, the same as for the tables Spark creates.
    """
    if not _IDENT.match(identifier):
        raise ValueError(f"not a plain SQL identifier: {identifier!r}")
    return identifier


def custom_schema(schema: StructType) -> str:
    """``customSchema`` text for Spark's JDBC reader."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_jdbc(spark: SparkSession, conn: Connection, table: str, schema: StructType | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read a whole table, in parallel ranges of ``partition_column`` when given.

    Without explicit bounds, the column's minimum and maximum are fetched
    with one small aggregate query pushed to the database.
    """
    reader = spark.read.format("jdbc").options(**conn.options()).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    if schema is not None:
        reader = reader.option("customSchema", custom_schema(schema))
    if partition_column:
        if lower_bound is None or upper_bound is None:
            bounds = (spark.read.format("jdbc").options(**conn.options())
                      .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                       f"FROM {table}").load().first())
            lower_bound = bounds["lo"] if lower_bound is None else lower_bound
            upper_bound = bounds["hi"] if upper_bound is None else upper_bound
        if lower_bound is not None and upper_bound is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(int(lower_bound)))
                      .option("upperBound", str(int(upper_bound) + 1))
                      .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    df = reader.load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def append_jdbc(batch: DataFrame, conn: Connection, table: str,
                column_types: str | None = None) -> None:
    """Insert the batch into ``table``; Spark creates the table when it is missing."""
    writer = batch.write.format("jdbc").options(**conn.options()).option("dbtable", table).mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def staged_upsert_statements(target: str, staging: str, keys, columns) -> list[str]:
    """The delete and insert run in one transaction after staging.

    ``DELETE ... WHERE EXISTS`` with plain equality on every key: NULL keys
    never match, and all target rows of a batch key go.
    """
    keys = [keys] if isinstance(keys, str) else list(keys or [])
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    t, s = quote(target), quote(staging)
    match = " AND ".join(f"{t}.{quote(k)} = {s}.{quote(k)}" for k in keys)
    cols = ", ".join(quote(c) for c in columns)
    return [
        f"DELETE FROM {t} WHERE EXISTS (SELECT 1 FROM {s} WHERE {match})",
        f"INSERT INTO {t} ({cols}) SELECT {cols} FROM {s}",
    ]


def staging_name(target: str) -> str:
    """A staging table name no other run uses."""
    return f"stage_{target}_{uuid.uuid4().hex[:16]}"


def upsert_jdbc(batch: DataFrame, conn: Connection, target: str, keys,
                column_types: str | None = None) -> None:
    """Stage the batch, delete matching keys and insert it in one transaction, drop staging.

    A missing target is created (empty, with the batch's columns) first.
    Needs classic Spark: the transaction runs on a driver-side JDBC
    connection.
    """
    keys = [keys] if isinstance(keys, str) else list(keys or [])
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    spark = batch.sparkSession
    staging = staging_name(target)
    statements = staged_upsert_statements(target, staging, keys, batch.columns)
    append_jdbc(batch.limit(0), conn, target, column_types)
    writer = batch.write.format("jdbc").options(**conn.options()).option("dbtable", staging).mode("error")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in conn.options().items():
        if k in ("user", "password"):
            props.setProperty(k, v)
    if conn.driver:
        jvm.java.lang.Class.forName(conn.driver)
    db = jvm.java.sql.DriverManager.getConnection(conn.url, props)
    try:
        db.setAutoCommit(False)
        stmt = db.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
            db.commit()
        except Exception:
            db.rollback()
            raise
        finally:
            stmt.close()
        db.setAutoCommit(True)
        drop = db.createStatement()
        try:
            drop.executeUpdate(f"DROP TABLE {quote(staging)}")
        finally:
            drop.close()
    finally:
        db.close()
