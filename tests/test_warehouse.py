"""Keyed upserts, appends, versioned tables, dedup and diffs on hand-built rows."""

import pytest

from meridian.operators.warehouse import (append_rows, duplicate_keys, latest_per_key, price_diff,
                                          upsert_rows, upsert_survivors)
from meridian.sources import fs
from meridian.sources.files import FileTable
from tests.compare import diff_rows

SCHEMA = "place_id long, price double"
TARGET = [(1, 10.0), (2, 20.0), (3, 30.0), (None, 40.0)]
BATCH = [(2, None), (3, 31.0), (3, 32.0), (4, 44.0), (None, 41.0)]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_upsert_semantics(spark):
    target, batch = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)
    expected = [(1, 10.0), (2, None), (3, 31.0), (3, 32.0), (4, 44.0), (None, 40.0), (None, 41.0)]
    assert not diff_rows(rows(upsert_rows(target, batch, ["place_id"])), expected)
    assert not diff_rows(rows(append_rows(target, batch)), TARGET + BATCH)
    assert not diff_rows(rows(upsert_survivors(target, batch, "place_id")), [(1, 10.0), (None, 40.0)])


def test_upsert_twice_with_non_null_keys_is_idempotent(spark):
    target = spark.createDataFrame(TARGET[:3], SCHEMA)
    batch = spark.createDataFrame([(2, 21.0), (5, 50.0)], SCHEMA)
    once = upsert_rows(target, batch, ["place_id"])
    assert not diff_rows(rows(upsert_rows(once, batch, ["place_id"])), rows(once))


def test_composite_key_needs_all_columns_equal(spark):
    schema = "a long, b string, v double"
    target = spark.createDataFrame([(1, "x", 1.0), (1, "y", 2.0), (2, "x", 3.0)], schema)
    batch = spark.createDataFrame([(1, "x", 9.0), (2, None, 8.0)], schema)
    got = rows(upsert_rows(target, batch, ["a", "b"]))
    assert not diff_rows(got, [(1, "y", 2.0), (2, "x", 3.0), (1, "x", 9.0), (2, None, 8.0)])


def test_empty_key_list_is_rejected(spark):
    df = spark.createDataFrame(TARGET, SCHEMA)
    with pytest.raises(ValueError):
        upsert_rows(df, df, [])


def test_latest_duplicates_and_diff(spark):
    schema = "place_id long, representative_nightly_price double, loaded_at timestamp"
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    table = spark.createDataFrame([(1, 5.0, t1), (1, None, t2), (1, 7.0, t2), (2, None, t1), (2, None, t1),
                                   (None, 3.0, t2), (3, 1.0, t1)], schema)
    latest = {r[0]: r[1] for r in latest_per_key(table).collect()}
    assert latest == {1: 7.0, 2: None, 3: 1.0}
    dups = {r.place_id: (r.n_rows, r.n_prices) for r in duplicate_keys(table).collect()}
    assert dups == {1: (3, 3), 2: (2, 1)}
    new = spark.createDataFrame([(1, 7.0), (2, 4.0), (4, None)], "place_id long, representative_nightly_price double")
    diff = {r.place_id: r.change_type for r in price_diff(latest_per_key(table), new).collect()}
    assert diff == {1: "same", 2: "changed", 3: "removed", 4: "new"}


def test_file_table_versions_and_leftovers(spark, tmp_path):
    table = FileTable(spark, str(tmp_path / "t"))
    assert not table.exists()
    table.replace(spark.createDataFrame(TARGET, SCHEMA))
    first = table.current_version()
    # A stopped run: data written under an unpublished version and a temporary manifest.
    spark.createDataFrame([(9, 9.0)], SCHEMA).write.parquet(f"{table.location}/data/99999999999999999999-x")
    fs.write_text_atomic(spark, f"{table.location}/_manifests/99999999999999999999-x.tmp-1", "99999999999999999999-x\n")
    assert table.current_version() == first
    table.upsert(spark.createDataFrame(BATCH, SCHEMA), ["place_id"])
    assert table.current_version() != first
    assert len(rows(table.read())) == 7
    assert any(p.endswith("99999999999999999999-x") for p in table.unpublished_folders())
    table.append(spark.createDataFrame([(8, 8.0)], SCHEMA), token="b1")
    table.append(spark.createDataFrame([(8, 8.0)], SCHEMA), token="b1")
    assert len(rows(table.read())) == 8


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = FileTable(spark, str(tmp_path / "t"))
    table.replace(spark.createDataFrame(TARGET, SCHEMA))
    from pyspark.sql import functions as F
    bad = spark.createDataFrame([(1, 1.0)], SCHEMA).withColumn(
        "price", F.when(F.col("place_id") == 1, F.raise_error(F.lit("stop"))).otherwise(F.col("price")))
    with pytest.raises(Exception):
        table.upsert(bad, ["place_id"])
    assert not diff_rows(rows(table.read()), TARGET)


def test_job_from_parquet_into_file_table_reruns_cleanly(spark, data_root, tmp_path):
    from meridian.plans.enrichment import run_job
    from meridian.sources.endpoints import FileTableSink, ParquetSource
    source = ParquetSource(spark, f"{data_root}/sf0.001")
    sink = FileTableSink(spark, str(tmp_path / "warehouse"))
    run_job(source, sink)
    first = sink.table.read()
    first_rows = sorted(((r.place_id, r.representative_nightly_price) for r in first.collect()), key=str)
    first_time = {r.loaded_at for r in first.collect()}
    run_job(source, sink)
    second = sink.table.read()
    second_rows = sorted(((r.place_id, r.representative_nightly_price) for r in second.collect()), key=str)
    second_time = {r.loaded_at for r in second.collect()}
    assert second_rows == first_rows
    assert len(first_time) == 1 and len(second_time) == 1 and second_time.pop() > first_time.pop()
    assert len(sink.table.versions()) == 2
