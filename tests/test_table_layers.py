"""Upserts as small additions, merging them, and loads that overlap in time."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from meridian.operators.warehouse import upsert_rows
from meridian.session import scratch_path
from meridian.sources import fs
from meridian.sources.files import MOST_LAYERS, FileTable, TableChanged

SCHEMA = "id bigint, kind string, price double"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def batch(spark, seed, number, highest=300):
    own = random.Random(seed)
    return spark.createDataFrame([(own.choice([None, own.randrange(highest)]) if i % 9 == 0 else own.randrange(highest),
                                   own.choice("ab"), own.choice([None, float(seed)])) for i in range(number)], SCHEMA)


@pytest.mark.parametrize("key", [None, "id"])
def test_layers_read_as_if_the_table_was_rewritten(spark, key):
    table = FileTable(spark, scratch_path(spark, "layers"), SCHEMA, key, groups=8)
    expected = batch(spark, 0, 400)
    table.replace(expected)
    for seed in range(1, MOST_LAYERS + 4):  # merged on the way
        more = batch(spark, seed, 15)
        keys = ["id", "kind"] if seed % 4 == 3 else ["id"]
        if seed % 3:
            table.upsert(more, keys)
            expected = upsert_rows(expected, more, keys)
        else:
            table.append(more)
            expected = expected.unionByName(more)
        expected = spark.createDataFrame(expected.collect(), SCHEMA)
        assert rows(table.read()) == rows(expected)
    assert len(table.manifest().layers) <= MOST_LAYERS + 1
    table.compact()
    assert rows(table.read()) == rows(expected)


def test_small_upsert_writes_only_its_batch(spark):
    table = FileTable(spark, scratch_path(spark, "small"), SCHEMA)
    table.replace(spark.range(200_000).selectExpr("id", "'a' AS kind", "id * 1D AS price"))
    before = set(table.read().inputFiles())
    table.upsert(spark.createDataFrame([(5, "b", 0.5)], SCHEMA), ["id"])
    written = table.folders()[-1]
    assert before <= set(table.read().inputFiles())
    assert spark.read.parquet(written).count() == 1
    assert table.read().count() == 200_000 and table.read().where("id = 5").first().price == 0.5


def test_many_small_loads_never_rewrite_a_large_table(spark):
    table = FileTable(spark, scratch_path(spark, "loads"), SCHEMA)
    table.replace(spark.range(50_000).selectExpr("id", "'a' AS kind", "id * 1D AS price"))
    large = table.manifest().layers[0]
    for number in range(20):
        table.upsert(spark.createDataFrame([(number, "b", 1.0), (number + 1, "b", float(number)), (None, "b", 0.0)], SCHEMA), ["id"])
        assert table.manifest().layers[0] == large and len(table.manifest().layers) <= MOST_LAYERS
    changed = [(r.id, r.price) for r in table.read().where("kind = 'b'").collect()]
    assert sorted(changed, key=str) == sorted([*((i, 1.0) for i in range(20)), (20, 19.0), *[(None, 0.0)] * 20], key=str)
    assert table.read().count() == 50_020


def test_merging_leaves_files_without_changed_keys_alone(spark):
    table = FileTable(spark, scratch_path(spark, "groups"), SCHEMA, key="id", groups=32)
    table.replace(spark.range(10_000).selectExpr("id", "'a' AS kind", "1.0 AS price"))
    before = set(spark.read.parquet(*table.folders()).inputFiles())
    assert len(before) == 32
    table.upsert(spark.createDataFrame([(1, "b", 2.0), (2, "b", 2.0), (20_000, "b", 2.0)], SCHEMA), ["id"])
    _, merged = table._split(table.manifest().layers)
    assert len({f for f in table._merged(merged).inputFiles() if f in before}) <= 3
    table.compact()
    after = set(spark.read.parquet(*table.folders()).inputFiles())
    assert 29 <= len(before & after) < 32 and len(after) == 32
    assert table.read().count() == 10_001 and table.read().where("kind = 'b'").count() == 3


def test_interleaved_loads_all_stay(spark, monkeypatch):
    table = FileTable(spark, scratch_path(spark, "writers"), SCHEMA)
    table.replace(batch(spark, 0, 10).limit(0))
    other, publish = FileTable(spark, table.location, SCHEMA), fs.write_text_once
    interrupted = []

    def publish_after_another(session, path, text):
        if not interrupted:  # another writer takes the same number first
            interrupted.append(path)
            other.append(spark.createDataFrame([(2, "b", 2.0)], SCHEMA))
        return publish(session, path, text)

    monkeypatch.setattr(fs, "write_text_once", publish_after_another)
    table.append(spark.createDataFrame([(1, "a", 1.0)], SCHEMA))
    assert rows(table.read()) == [(1, "a", 1.0), (2, "b", 2.0)]
    interrupted.clear()
    with pytest.raises(TableChanged):
        table.replace(spark.createDataFrame([(3, "c", 3.0)], SCHEMA))
    assert rows(table.read()) == [(1, "a", 1.0), (2, "b", 2.0), (2, "b", 2.0)]


def test_many_writers_at_once(spark):
    location = scratch_path(spark, "many")
    FileTable(spark, location, SCHEMA).replace(spark.createDataFrame([(-1, "z", 0.0)], SCHEMA))

    def load(number):
        FileTable(spark, location, SCHEMA).upsert(spark.createDataFrame([(number, "a", 1.0)] * 2, SCHEMA), ["id"])

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(load, range(14)))
    assert [r[0] for r in rows(FileTable(spark, location, SCHEMA).read().orderBy("id"))].count(-1) == 1
    assert sorted(r.id for r in FileTable(spark, location, SCHEMA).read().collect()) == sorted([-1, *range(14), *range(14)])


def test_leftovers_are_recorded_once(spark):
    table = FileTable(spark, scratch_path(spark, "leftovers"), SCHEMA)
    table.replace(batch(spark, 0, 5))
    batch(spark, 1, 5).write.parquet(f"{table.location}/data/stopped")
    assert table.discard_leftovers() == ["stopped"]
    assert table.discard_leftovers() == []
    assert table.manifest().discarded == ("stopped",)
    assert rows(table.read()) == rows(batch(spark, 0, 5))


def test_tables_with_a_plain_list_of_folders_are_read(spark):
    table = FileTable(spark, scratch_path(spark, "plain"), SCHEMA)
    for name in ("one", "two"):
        batch(spark, len(name), 5).write.parquet(f"{table.location}/data/{name}{len(name)}")
    batch(spark, 9, 4).write.parquet(f"{table.location}/data/last")
    fs.write_text_atomic(spark, f"{table.location}/_manifests/00000001700000000000-ab12", "one3\nlast\n")
    assert table.read().count() == 9
    table.append(batch(spark, 2, 3))
    assert table.read().count() == 12 and len(table.versions()) == 2
