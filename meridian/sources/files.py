"""A Parquet table that changes by small additions, and is published version by version.

Plain Parquet folders cannot be rewritten in place: overwriting a path while reading it
deletes the files being read, and a failed overwrite leaves a half-written table.  A
``FileTable`` never modifies data files:

* ``<location>/data/<folder>/`` holds the files of one write, a *layer* of the table;
* ``<location>/_manifests/<number>`` lists the layers of one version, and is published only
  after its data is written.

**Changes.**  An upsert writes its batch only.  The manifest notes on which key columns the
layer replaces what lies below it, and readers leave out rows that a later layer replaces.
Once layers pile up the newest are merged (``compact``); an older layer far larger than they are stays as it is.  A table with a ``key`` keeps its rows in
groups by a hash of it, so merging reads and writes only groups that hold changed keys.

**Writers.**  A version gets the number after its predecessor's, and a number can be
published once.  A writer that finds its number taken builds its manifest anew on the version
that came first, so loads that overlap in time all stay.  What a stopped run leaves is never
read and never blocks the next run.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.operators.warehouse import check_keys
from meridian.sources import fs

# Layers a table may have before they are merged.
MOST_LAYERS = 8
GROUPS = 64
_GROUP = "_group"
_log = logging.getLogger(__name__)


class TableChanged(RuntimeError):
    """Another writer published a version that this whole-table write would undo."""


@dataclass(frozen=True)
class Layer:
    """One write: its folder, the key columns on which it replaces earlier rows, and the
    groups of the folder that still count (all files if None)."""

    folder: str
    replaces: tuple[str, ...] = ()
    groups: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Manifest:
    """What one version of the table consists of.

    ``tokens`` holds the last token of every writer, ``notes`` the largest numbers that writers
    left for the next one, ``discarded`` the folders of stopped runs.
    """

    layers: tuple[Layer, ...] = ()
    tokens: dict[str, str] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)
    discarded: tuple[str, ...] = ()

    @staticmethod
    def parse(text: str) -> Manifest:
        if not text.startswith("{"):  # a plain list of folders, as tables had before they had layers
            return Manifest(tuple(Layer(name) for name in text.split("\n") if name))
        content = json.loads(text)
        layers = tuple(Layer(x["folder"], tuple(x["replaces"]), None if x["groups"] is None else tuple(x["groups"]))
                       for x in content["layers"])
        return Manifest(layers, content["tokens"], content["notes"], tuple(content["discarded"]))


class FileTable:
    """A versioned Parquet table at ``location``."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType | str | None = None,
                 key: str | None = None, groups: int = GROUPS):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.key, self.groups = key, groups

    # -- versions -------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.location}/_manifests"

    def versions(self) -> list[str]:
        """Published versions, oldest first."""
        return [n for n in fs.list_names(self.spark, self._manifest_dir()) if ".tmp-" not in n]

    def current_version(self) -> str | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def manifest(self, version: str | None = None) -> Manifest:
        version = version or self.current_version()
        return Manifest.parse(fs.read_text(self.spark, f"{self._manifest_dir()}/{version}")) if version else Manifest()

    def _paths(self, layer: Layer) -> list[str]:
        root = f"{self.location}/data/{layer.folder}"
        return [root] if layer.groups is None else [f"{root}/{group}" for group in layer.groups]

    def folders(self, version: str | None = None) -> list[str]:
        """The folders that a version is read from."""
        return [path for layer in self.manifest(version).layers for path in self._paths(layer)]

    def unpublished_folders(self) -> list[str]:
        """Data folders no manifest refers to: leftovers of stopped runs, or loads under way."""
        referenced = {layer.folder for v in self.versions() for layer in self.manifest(v).layers}
        return [f"{self.location}/data/{n}" for n in fs.list_names(self.spark, f"{self.location}/data")
                if n not in referenced]

    def discard_leftovers(self) -> list[str]:
        """Record the folders of stopped runs as discarded, and report those not recorded before.

        Call it only while no other load is under way.  Files are left in place.
        """
        known = self.manifest().discarded
        found = [path.rsplit("/", 1)[-1] for path in self.unpublished_folders()]
        new = [name for name in found if name not in known]
        if new and self.exists():
            self._publish(lambda now: replace(now, discarded=tuple(sorted({*now.discarded, *new}))))
            _log.warning("discarded what stopped runs left of %s: %s", self.location, ", ".join(new))
        return new

    # -- reads ----------------------------------------------------------
    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(*paths)

    def _merged(self, layers: Sequence[Layer]) -> DataFrame:
        """The rows of all layers, without those that a later layer replaces."""
        # Layers with no replacement between them are read at once.
        runs: list[tuple[int, list[str]]] = []
        for number, layer in enumerate(layers):
            if not runs or layer.replaces:
                runs.append((number, []))
            runs[-1][1].extend(self._paths(layer))
        runs = [(number, paths) for number, paths in runs if paths]
        if not runs:
            return self._scan(self._paths(replace(self.manifest().layers[0], groups=None))).limit(0)
        if len(runs) == 1:
            return self._scan(runs[0][1])
        rows = reduce(DataFrame.unionByName, (self._scan(paths).withColumn("_run", F.lit(n)) for n, paths in runs))
        for keys in sorted({layer.replaces for layer in layers if layer.replaces}):
            names = [f"_key{i}" for i in range(len(keys))]
            replaced = reduce(DataFrame.unionByName, (
                self._scan(self._paths(layer)).select(*(F.col(k).alias(n) for k, n in zip(keys, names)), F.lit(number).alias("_by"))
                for number, layer in enumerate(layers) if layer.replaces == keys))
            last = replaced.dropna(subset=names).groupBy(*names).agg(F.max("_by").alias("_by"))
            same = reduce(Column.__and__, (F.col(k) == F.col(n) for k, n in zip(keys, names)))
            rows = rows.join(last, same & (F.col("_run") < F.col("_by")), "left_anti")
        return rows.drop("_run")

    def read(self, version: str | None = None) -> DataFrame:
        layers = self.manifest(version).layers
        if not layers:
            raise FileNotFoundError(f"no published version of the table at {self.location}")
        return self._merged(layers)

    def read_for(self, keys: DataFrame) -> DataFrame:
        """The table without groups of rows that cannot hold any of ``keys``, a column named as the key.

        Rows with other keys may come too.
        """
        layers = self.manifest().layers
        if self.key is None or all(layer.groups is None for layer in layers):
            return self.read()
        wanted = self._groups_of(keys)
        return self._merged([layer if layer.groups is None else replace(layer, groups=tuple(g for g in layer.groups if g in wanted))
                             for layer in layers])

    def _groups_of(self, rows: DataFrame) -> set[str]:
        """Names of the groups that rows belong to, at most one per group of the table."""
        group = F.concat(F.lit(f"{_GROUP}="), F.pmod(F.xxhash64(self.key), F.lit(self.groups)).cast("string"))
        return {r[0] for r in rows.select(group).distinct().collect()}

    def read_or_empty(self) -> DataFrame:
        """The table, or no rows of its declared schema when nothing was published yet."""
        return self.read() if self.exists() else self.spark.createDataFrame([], self.schema)

    def notes(self) -> dict[str, int]:
        """Numbers that writers left for the next one, such as the latest load time."""
        return self.manifest().notes

    # -- writes ---------------------------------------------------------
    def has_token(self, token: str) -> bool:
        """Whether this was the last idempotency token of its writer, the part before the last ``-``."""
        return self.manifest().tokens.get(token.rpartition("-")[0]) == token

    def _publish(self, change: Callable[[Manifest], Manifest | None], token: str | None = None,
                 notes: dict[str, int] | None = None) -> str | None:
        """Publish a changed manifest as the version after the newest one.

        If another writer takes that number first, the change is applied to its version.  A
        change may return None to give up.
        """
        while True:
            last = self.current_version()
            changed = change(self.manifest(last))
            if changed is None:
                return None
            tokens = changed.tokens | ({token.rpartition("-")[0]: token} if token else {})
            left = {name: max(number, changed.notes.get(name, number)) for name, number in (notes or {}).items()}
            changed = replace(changed, tokens=tokens, notes=changed.notes | left)
            version = f"{int(last.split('-')[0]) + 1 if last else 0:020d}"
            if fs.write_text_once(self.spark, f"{self._manifest_dir()}/{version}", json.dumps(asdict(changed), indent=1)):
                return version

    def _write(self, df: DataFrame, partition_by=None) -> str:
        folder = f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.location}/data/{folder}")
        return folder

    def _write_base(self, df: DataFrame, partition_by=None) -> Layer:
        """Write rows that make up the table or whole groups of it."""
        if self.key is None or partition_by:
            return Layer(self._write(df, partition_by))
        group = F.pmod(F.xxhash64(self.key), F.lit(self.groups))
        folder = self._write(df.withColumn(_GROUP, group).repartition(_GROUP), [_GROUP])
        names = fs.list_names(self.spark, f"{self.location}/data/{folder}")
        written = tuple(n for n in names if n.startswith(f"{_GROUP}="))
        return Layer(folder, (), written) if written else Layer(self._write(df))

    def replace(self, df: DataFrame, partition_by=None, token: str | None = None,
                notes: dict[str, int] | None = None) -> str:
        """Publish ``df`` as the whole table.

        Raises ``TableChanged`` if another writer publishes a version meanwhile, as ``df``
        knows nothing of it.
        """
        before = self.current_version()
        layer = self._write_base(df, partition_by)

        def change(now: Manifest) -> Manifest:
            if self.current_version() != before:
                raise TableChanged(f"{self.location} was changed while it was being replaced")
            return replace(now, layers=(layer,))

        return self._publish(change, token, notes)

    def append(self, batch: DataFrame, token: str | None = None, notes: dict[str, int] | None = None) -> str | None:
        """Add the batch as a new layer; existing files are referenced, not copied.

        Creates the table when it is missing.  With a ``token`` (such as a stream's name and
        batch id) a batch that was the writer's last one is skipped, so a replayed
        micro-batch is not added twice.
        """
        if token is not None and self.has_token(token):
            return None
        return self._add(batch, (), token, notes)

    def upsert(self, batch: DataFrame, keys, notes: dict[str, int] | None = None) -> str:
        """Replace the rows whose key is in the batch and insert the whole batch.

        Only the batch is written, whatever the size of the table.
        """
        return self._add(batch, tuple(check_keys(keys)), None, notes)

    def _add(self, batch: DataFrame, replaces: tuple[str, ...], token: str | None, notes) -> str:
        layers = self.manifest().layers
        if layers:  # the columns and types of the table, so that keys fall into the same groups
            batch = batch.select(*(F.col(f.name).cast(f.dataType) for f in self._scan(self._paths(layers[0])).schema))
        layer = Layer(self._write(batch), replaces)
        version = self._publish(lambda now: replace(now, layers=(*now.layers, layer)), token, notes)
        number = len(self.manifest(version).layers)
        if number > MOST_LAYERS and number % MOST_LAYERS == 1:  # of loads that overlap in time, one merges
            version = self.compact(newest=True) or version
        return version

    def _first_to_merge(self, layers: tuple[Layer, ...]) -> int:
        """The layer from which on newer ones are merged, so that many small loads don't rewrite a large table.

        Older layers stay as they are if they are more than twice as large as all newer ones together.
        """
        if self.key is not None or len(layers) < 2:
            return 0
        size = lambda number: fs.size(self.spark, f"{self.location}/data/{layers[number].folder}")
        first = len(layers) - 2
        total = size(first) + size(first + 1)
        while first and (older := size(first - 1)) <= 2 * total:
            first, total = first - 1, total + older
        return first if len({layer.replaces for layer in layers[first:]}) == 1 else 0

    def compact(self, newest: bool = False) -> str | None:
        """Merge the layers, or only the ``newest``; the table's rows stay the same.

        In a table with a ``key``, groups without changed keys are neither read nor written.
        Layers that others add meanwhile are kept on top.  Returns None if another writer
        replaced or merged the layers first.
        """
        merged = self.manifest().layers
        first = self._first_to_merge(merged) if newest else 0
        if first:  # together they replace what each of them did
            base = (*merged[:first], Layer(self._write(self._merged(merged[first:])), merged[first].replaces))
        else:
            kept, rewritten = self._split(merged)
            if len(rewritten) < 2 and not any(layer.replaces for layer in rewritten):
                return None
            base = (*kept, self._write_base(self._merged(rewritten)))

        def change(now: Manifest) -> Manifest | None:
            if now.layers[:len(merged)] != merged:
                return None
            return replace(now, layers=(*base, *now.layers[len(merged):]))

        return self._publish(change)

    def _split(self, layers: tuple[Layer, ...]) -> tuple[list[Layer], list[Layer]]:
        """Layers that can stay as they are, and those to merge."""
        grouped = [layer for layer in layers if layer.groups is not None]
        changes = layers[len(grouped):]
        by_key = all(not layer.replaces or self.key in layer.replaces for layer in changes)
        if self.key is None or not grouped or not changes or not by_key or layers[:len(grouped)] != tuple(grouped):
            return [], list(layers)
        touched = self._groups_of(self._scan([path for layer in changes for path in self._paths(layer)]))
        part = lambda inside: [replace(layer, groups=names) for layer in grouped
                               if (names := tuple(g for g in layer.groups if (g in touched) == inside))]
        return part(False), [*part(True), *changes]
