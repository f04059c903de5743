"""A keyed, partitioned, copy-on-write Parquet table with atomic versions.

Layout under the table path:

    version=<v>/<partition>=<p>/part-*.parquet
    version=<v>/_SUCCESS

Each version rewrites only the partitions (routes) it touches. The current
state of a partition is its newest complete version folder; a version is
complete once the output committer has written `_SUCCESS`, so a crashed
write is invisible and is replaced by the retry. Only folder names and
partition values ever reach the driver; rows stay on the executors.

Two merge policies share the layout:

* precombine: within a batch the greatest ordering tuple wins per key; a
  later batch replaces a stored row, even with an older event time. A key
  whose partition value changes lives under both partitions.
* mirror: every row carries its log position and deletes are stored as
  marker rows, so applying changes is a max-by-position merge that does not
  depend on batch boundaries or redelivery. Reads keep, per key, the entry
  at the greatest position and hide markers.

Writers take version numbers with `reserve`, which notes under `_versions/` how
far each has read the table. A stream's batch that a later version passed over,
as a compaction can, is found by those notes and written again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcflow import schemas
from cdcflow.operators.dedup import precombine
from cdcflow.session import create_file, read_text, write_text

DELETED = "_deleted"
RANGE_COLUMN = "key_range"
POSITION_COLUMNS = ["_server_id", "_file", "_pos", "_row"]


def folder_value(value) -> str:
    """A partition value as Spark writes it in folder names."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))


class LakeTable:
    """A versioned table at `path`, partitioned by one column and keyed by others."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 key: list[str] | str | None = None, partition: str | None = None,
                 policy: str | None = None, key_range: int | None = None,
                 order_schema: T.StructType | None = None):
        if policy not in (None, "precombine", "mirror"):
            raise ValueError("policy must be 'precombine' or 'mirror'")
        self.spark = spark
        self.path = path.rstrip("/")
        # Settings that shape the files are kept with them; a table opened by its path alone takes them over.
        text = self._read_text(f"{self.path}/_table.json")
        self._noted = json.loads(text) if text else None
        if self._noted:
            for name, given in (("policy", policy), ("key_range", key_range)):
                if given is not None and given != self._noted[name]:
                    raise ValueError(f"{self.path} has {name} {self._noted[name]}, not {given}")
            policy, key_range = self._noted["policy"], self._noted["key_range"]
        policy = policy or "precombine"
        noted = self._noted or {}
        if schema is None:
            schema = T.StructType.fromJson(noted["schema"]) if "schema" in noted else schemas.SERVING_SCHEMA
        self.schema = schema
        key = key or noted.get("key", schemas.KEY)
        self.key = [key] if isinstance(key, str) else list(key)
        self.partition = partition = partition or noted.get("partition", schemas.PARTITION_COLUMN)
        self.policy = policy
        # Optional second folder level, key_range = floor(key / key_range): keys
        # only grow, so inserts touch the newest ranges and a batch rewrites
        # those ranges instead of whole routes.
        self.key_range = key_range
        self.partitions = [partition] + ([RANGE_COLUMN] if key_range else [])
        # With an order schema (precombine only), each stored row keeps its
        # ordering tuple and an upsert is a max over stored and new rows, so
        # the result does not depend on the order in which batches are
        # written. Without one, a batch row simply replaces the stored row.
        if order_schema is None and noted.get("order_schema"):
            order_schema = T.StructType.fromJson(noted["order_schema"])
        self.order_schema = order_schema
        # Set where all folders grow alike, as buckets do: one task can then write each of them whole.
        self.even_folders = False
        # Columns whose values changed type are stored as text, as they were sent, and
        # served as the type named here. Versions before `from` hold the older types.
        self.served: dict[str, str] = noted.get("served", {})
        self.retyped: list[dict] = noted.get("retyped", [])
        # Folder -> newest complete version, listed once and then kept current
        # by this writer, so a long-running stream does not list every version
        # folder on every batch. Assumes one writer; refresh() re-lists.
        self._index: dict[str, int] | None = None
        # Folders that this object wrote, the only ones it may delete.
        self._made: set[str] = set()

    def refresh(self) -> None:
        """Forgets the folder index; the next read lists the table again."""
        self._index = None

    # ---- folder metadata (names only) ---------------------------------
    def _fs(self):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def _list(self, path: str) -> list[str]:
        fs, jvm = self._fs()
        p = jvm.org.apache.hadoop.fs.Path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _exists(self, path: str) -> bool:
        fs, jvm = self._fs()
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))

    def version_path(self, version: int) -> str:
        return f"{self.path}/version={int(version)}"

    def is_complete(self, version: int) -> bool:
        return self._exists(f"{self.version_path(version)}/_SUCCESS")

    def _marked(self, folders: str) -> list[str]:
        """Paths below the table of the folders that match a pattern and hold a commit marker."""
        fs, jvm = self._fs()
        depth = folders.count("/") + 1
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folders}/_SUCCESS"))
        return ["/".join(f.getPath().toString().split("/")[-depth - 1:-1]) for f in found or []]

    def versions(self, complete_only: bool = True) -> list[int]:
        names = self._marked("version=*") if complete_only else self._list(self.path)
        return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith("version="))

    def _stored_folders(self) -> list[tuple[int, str]]:
        """(version, folder) of every partition folder with files, complete or not.

        Spark's file index finds the files; it lists the folders of a large
        table in parallel, as a job.
        """
        if not self._exists(self.path):
            return []
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.path).inputFiles()
        depth = len(self.partitions)
        # .../version=3/routeid=192/part-0.parquet
        paths = {tuple(unquote(file).split("/")[-depth - 2:-1]) for file in files}
        return sorted((int(version.split("=", 1)[1]), "/".join(rest)) for version, *rest in paths
                      if version.startswith("version=") and len(rest) == depth
                      and all(name.startswith(f"{c}=") for name, c in zip(rest, self.partitions)))

    def _folders(self) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
        """The stored folders that are complete, and those that are not."""
        stored, whole = self._stored_folders(), set(self.versions())
        marked: set[str] = set()
        if others := sorted({v for v, _ in stored} - whole):
            versions = ",".join(map(str, others))
            marked = set(self._marked("/".join([f"version={{{versions}}}", *[f"{c}=*" for c in self.partitions]])))
        complete = [(v, rel) for v, rel in stored if v in whole or f"version={v}/{rel}" in marked]
        return complete, sorted(set(stored) - set(complete))

    def folders(self) -> list[tuple[int, str]]:
        """(version, folder) of every complete partition folder; the folder is the
        path below the version, e.g. 'routeid=192' or 'routeid=192/key_range=3'.

        A folder is complete when its version carries the commit marker, or
        when the folder itself does (a lake written one partition at a time).
        """
        return self._folders()[0]

    def partition_values(self) -> list[tuple[int, str]]:
        """(version, partition value) of complete folders of a one-level table."""
        return [(v, rel.split("=", 1)[1]) for v, rel in self.folders()]

    def folder_of(self, values: tuple) -> str:
        return "/".join(f"{c}={folder_value(v)}" for c, v in zip(self.partitions, values))

    def current_folders(self, partitions=None) -> dict[str, int]:
        """Folder -> newest complete version that wrote it; `partitions` limits
        the folders to the given ones (folder paths or one-level values)."""
        if self._index is None:
            index: dict[str, int] = {}
            for v, p in self.folders():
                if v > index.get(p, -1):
                    index[p] = v
            self._index = index
        if partitions is None:
            return dict(self._index)
        wanted = {p if "=" in str(p) else self.folder_of((p,)) for p in partitions}
        return {p: v for p, v in self._index.items() if p in wanted}

    def expired_folders(self, keep: int = 2) -> list[str]:
        """Paths of folders no reader needs while each partition keeps its newest
        `keep` complete versions: older complete folders, and incomplete ones
        older than the partition's newest complete folder. Listing only; the
        caller decides when to delete them."""
        complete: dict[str, list[int]] = {}
        whole, unfinished = self._folders()
        for v, rel in whole:
            complete.setdefault(rel, []).append(v)
        out = []
        for rel, vs in complete.items():
            out.extend(f"{self.version_path(v)}/{rel}" for v in sorted(vs, reverse=True)[keep:])
        out.extend(f"{self.version_path(v)}/{rel}" for v, rel in unfinished if v < max(complete.get(rel, [-1])))
        return sorted(out)

    def drop_expired(self, keep: int = 2) -> list[str]:
        """Deletes the expired folders and returns their paths. Only folders that this
        object wrote itself are deleted; others stay, for their owner to remove."""
        fs, jvm = self._fs()
        gone = [f for f in self.expired_folders(keep) if f in self._made]
        for f in gone:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f), True)
        self._made.difference_update(gone)
        self.refresh()
        return gone

    def _reserved(self) -> list[int]:
        fs, jvm = self._fs()
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_versions")
        return [int(f.getPath().getName()) for f in fs.listStatus(p)] if fs.exists(p) else []

    def next_version(self) -> int:
        return max([*self.versions(complete_only=False), *self._reserved()], default=-1) + 1

    def reserve(self) -> int:
        """Takes the next version number, for this writer alone.

        Its note says which version was the newest complete one after the number
        was taken, so whoever completes an older version later can tell that
        this writer may have missed it.
        """
        version = self.next_version()
        while not create_file(self.spark, f"{self.path}/_versions/{version}"):
            version = self.next_version()
        newest = next((v for v in reversed(self.versions(complete_only=False)) if self.is_complete(v)), -1)
        if self._index is not None and newest > max(self._index.values(), default=-1):
            self.refresh()  # another writer was here
        self._write_text(f"{self.path}/_versions/{version}", str(newest))
        return version

    def passed_over(self, version: int) -> bool:
        """Whether a later version was, or is being, written without sight of this one."""
        notes = (self._read_text(f"{self.path}/_versions/{v}") for v in self._reserved() if v > version)
        return any(not note or int(note) < version for note in notes)

    # ---- stream binding ------------------------------------------------
    def _read_text(self, path: str) -> str | None:
        return read_text(self.spark, path)

    def _write_text(self, path: str, text: str) -> None:
        write_text(self.spark, path, text)

    def bind_stream(self, checkpoint: str, fresh: bool) -> None:
        """Makes this table follow one stream, known by its checkpoint.

        A fresh checkpoint takes the table over, after all existing versions;
        a resumed checkpoint that the table does not follow is refused.
        """
        bound = self._stream()
        checkpoint = checkpoint.rstrip("/")
        if not fresh and bound is None and self.versions(complete_only=False):
            raise RuntimeError(f"{self.path} was not written by the stream checkpointed at {checkpoint}")
        if not fresh and bound is not None and bound["checkpoint"] != checkpoint:
            raise RuntimeError(f"{self.path} is bound to the stream checkpointed at {bound['checkpoint']}")
        if fresh or bound is None:
            version = self.next_version()
            self._note_batch({"checkpoint": checkpoint, "first": version}, -1, version - 1)

    def _stream(self) -> dict | None:
        text = self._read_text(f"{self.path}/_stream.json")
        return json.loads(text) if text else None

    def _note_batch(self, stream: dict, batch: int, version: int) -> None:
        self._write_text(f"{self.path}/_stream.json", json.dumps(stream | {"batch": batch, "version": version}))

    def batch_number(self, batch_id: int) -> int:
        """A number for a batch that no batch of an earlier stream of this table has."""
        return self._stream().get("first", 0) + batch_id

    def version_of_batch(self, batch_id: int) -> int:
        """The version that a batch of the bound stream writes.

        It is noted before the batch writes, so a replayed batch finds its own
        version again, unless a later one has passed it over.
        """
        bound = self._stream()
        if bound["batch"] == batch_id and not self.passed_over(bound["version"]):
            return bound["version"]
        version = self.reserve()
        self._note_batch(bound, batch_id, version)
        return version

    def write_batch(self, batch_id: int, write: Callable[[int], None]) -> None:
        """Calls `write(version)` for a batch of the bound stream, and again with a new
        version for as long as another writer has passed the batch over."""
        version = None
        while version != (version := self.version_of_batch(batch_id)):
            write(version)

    # ---- reads ---------------------------------------------------------
    def _stored_schema(self) -> T.StructType:
        fields = [f for f in self.schema.fields if f.name != self.partition]
        if self.policy == "mirror":
            fields = fields + [T.StructField(DELETED, T.BooleanType()),
                               T.StructField("_server_id", T.LongType()), T.StructField("_file", T.StringType()),
                               T.StructField("_pos", T.LongType()), T.StructField("_row", T.IntegerType())]
        if self.order_schema is not None:
            fields = fields + list(self.order_schema.fields)
        part_type = self.schema[self.partition].dataType
        extra = [T.StructField(RANGE_COLUMN, T.LongType())] if self.key_range else []
        return T.StructType(fields + [T.StructField("version", T.LongType()),
                                      T.StructField(self.partition, part_type)] + extra)

    def stored(self, partitions=None) -> DataFrame:
        """Raw current rows (markers included) with `version`, pruned to folders."""
        cur = self.current_folders(partitions)
        schema = self._stored_schema()
        if not cur:
            return self.spark.createDataFrame([], schema)
        return self._read([(v, rel) for rel, v in sorted(cur.items())])

    def stored_beside(self, rows: DataFrame) -> DataFrame:
        """Raw current rows of the folders that the given rows belong to."""
        return self.stored(self._touched(rows))

    def _read(self, folders: list[tuple[int, str]]) -> DataFrame:
        """The rows of the given folders, those written under older column types converted."""
        schema, parts = self._stored_schema(), []
        changes = [change["from"] for change in self.retyped]
        for at, (start, end) in enumerate(pairwise([0, *changes, float("inf")])):
            paths = [f"{self.version_path(v)}/{rel}" for v, rel in folders if start <= v < end]
            older = {c: kind for change in self.retyped[at:] for c, kind in change["types"].items()}
            if paths:
                stored = ", ".join(f"`{f.name}` {older.get(f.name, f.dataType.simpleString())}" for f in schema.fields)
                rows = self.spark.read.option("basePath", self.path).schema(stored).parquet(*paths)
                parts.append(rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) if older else rows)
        return reduce(DataFrame.union, parts)

    def retype(self, types: dict[str, str], version: int) -> None:
        """Stores the named columns as text from `version` on, and serves them as the given types."""
        old = {f.name: f.dataType.simpleString() for f in self.schema.fields
               if f.name in types and not isinstance(f.dataType, T.StringType)}
        if old and self.current_folders():
            self.retyped = [*self.retyped, {"from": version, "types": old}]
        if old:
            self.schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in old else f
                                        for f in self.schema.fields])
        self.served = self.served | types

    def snapshot(self, partitions=None, with_version: bool = False) -> DataFrame:
        """Current state in the table schema's column order."""
        df = self.stored(partitions)
        if self.policy == "mirror":
            # A move leaves a marker and a row at the same position; the row wins.
            order = F.struct(*[F.col(c) for c in POSITION_COLUMNS], (~F.col(DELETED)).alias("_live"), F.col(DELETED),
                             *[F.col(c) for c in self.schema.fieldNames() if c not in self.key])
            df = (df.groupBy(*self.key).agg(F.max(order).alias("m"))
                  .where(~F.col(f"m.{DELETED}"))
                  .select(*self.key, *[F.col(f"m.{c}").alias(c) for c in self.schema.fieldNames()
                                       if c not in self.key]))
        cols = ["version"] if with_version and self.policy != "mirror" else []
        return df.select(*cols, *[F.col(c).cast(self.served[c]).alias(c) if c in self.served else c
                                  for c in self.schema.fieldNames()])

    def all_versions(self, complete_only: bool = True) -> DataFrame:
        """Every stored copy across version folders, as a plain Parquet reader sees them."""
        folders = self.folders() if complete_only else [(v, "") for v in self.versions(complete_only=False)]
        return self._read(folders) if folders else self.spark.createDataFrame([], self._stored_schema())

    # ---- writes --------------------------------------------------------
    def write_version(self, df: DataFrame, version: int, folders: list[str] | None = None) -> None:
        """Writes rows as one version; it becomes visible when the commit marker lands.

        A rebalance hint on the partition column lets adaptive execution split
        a hot partition across tasks instead of writing it from one.
        """
        settings = {"policy": self.policy, "key_range": self.key_range, "schema": self.schema.jsonValue(),
                    "key": self.key, "partition": self.partition, "served": self.served, "retyped": self.retyped,
                    "order_schema": self.order_schema.jsonValue() if self.order_schema else None}
        if self._noted != settings:
            self._noted = settings
            self._write_text(f"{self.path}/_table.json", json.dumps(self._noted))
        if self.key_range and RANGE_COLUMN not in df.columns:
            df = df.withColumn(RANGE_COLUMN, self._range())
        cols = [c for c in self._stored_schema().fieldNames() if c != "version"]
        rows = df.select(*cols)
        if self.even_folders and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false":
            # Streams with state run without adaptive execution, which alone follows the hint:
            # every task would write a small file into every folder.
            rows = rows.repartition(*self.partitions)
        (rows.hint("rebalance", *self.partitions)
         .write.mode("overwrite").partitionBy(*self.partitions).parquet(self.version_path(version)))
        self._record(version, folders)

    def _record(self, version: int, folders: list[str] | None) -> None:
        """Notes the folders a committed version wrote (or forgets the index)."""
        self._made.update(f"{self.version_path(version)}/{f}" for f in folders or [])
        if folders is None or self._index is None:
            self._index = None
            return
        for f in folders:
            self._index[f] = int(version)

    def _range(self):
        return F.floor(F.col(self.key[0]) / F.lit(self.key_range)).cast("bigint")

    def _touched(self, best: DataFrame) -> list[str]:
        """Folders a batch touches: partition values only reach the driver."""
        if self.key_range:
            best = best.withColumn(RANGE_COLUMN, self._range())
        return [self.folder_of(tuple(r)) for r in best.select(*self.partitions).distinct().collect()]

    def upsert(self, batch: DataFrame, version: int, order: list[str]) -> bool:
        """Precombine upsert of one batch of rows; returns False when skipped.

        `order` names the batch's ordering columns (greatest wins, nulls
        lowest). A version that is already complete is skipped, so replaying a
        finished batch leaves the table unchanged; an incomplete one is
        overwritten. An empty batch writes nothing. A batch without the table's
        ordering columns replaces the stored rows.
        """
        if self.policy != "precombine":
            raise ValueError("upsert() is the precombine policy; use apply_changes() for mirror")
        if self.is_complete(version):
            return False
        names = self.schema.fieldNames()
        keys = [self.partition] + self.key
        kept = [c for c in names if c not in keys]
        ordered = self.order_schema is not None and set(self.order_schema.names) <= set(batch.columns)
        if self.order_schema is not None:
            kept = kept + self.order_schema.fieldNames()
            names = names + self.order_schema.fieldNames()
            batch = batch.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.order_schema.fields
                                        if f.name not in batch.columns])
        best = precombine(batch, keys, order, kept).persist()
        try:
            touched = self._touched(best)
            if not touched:
                return False
            if self.current_folders(touched) and ordered:
                current = self.stored(touched).select(*names)
                merged = precombine(current.unionByName(best.select(*names)), keys, order, kept)
            elif self.current_folders(touched):
                # A stored key may have several rows, as other writers leave them; the latest counts.
                latest = [c for c in ["event_time"] if c in kept]
                current = precombine(self.stored(touched).select(*names), keys, latest, kept).select(*names)
                merged = current.join(best.select(*keys), keys, "left_anti").unionByName(best.select(*names))
            else:
                merged = best.select(*names)  # only new folders: nothing to merge with
            self.write_version(merged, version, touched)
        finally:
            best.unpersist()
        return True

    def apply_changes(self, entries: DataFrame, version: int) -> bool:
        """Mirror merge of change entries (rows and delete markers with positions).

        `entries` has _deleted, the position columns and the table's columns;
        those it lacks are null. Per (partition, key) the entry at the greatest position wins,
        against both the batch and the stored state.
        """
        if self.policy != "mirror":
            raise ValueError("apply_changes() is the mirror policy")
        if self.is_complete(version):
            return False
        names = [c for c in self._stored_schema().fieldNames() if c != "version"]
        entries = entries.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields
                                        if f.name not in entries.columns])
        keys = [self.partition] + self.key
        rest = [c for c in names if c not in keys]
        order = F.struct(*[F.col(c) for c in POSITION_COLUMNS], (~F.col(DELETED)).alias("_live"), F.col(DELETED),
                         *[F.col(c) for c in rest if c not in POSITION_COLUMNS and c != DELETED])

        def reduce(df: DataFrame) -> DataFrame:
            return (df.groupBy(*keys).agg(F.max(order).alias("m"))
                    .select(*keys, *[F.col(f"m.{c}").alias(c) for c in rest]))

        if self.key_range and RANGE_COLUMN not in entries.columns:
            entries = entries.withColumn(RANGE_COLUMN, self._range())
        best = reduce(entries.select(*names)).persist()
        try:
            touched = self._touched(best)
            if not touched:
                return False
            if self.current_folders(touched):
                merged = reduce(self.stored(touched).select(*names).unionByName(best))
            else:
                merged = best
            self.write_version(merged, version, touched)
        finally:
            best.unpersist()
        return True

    def restore(self, export: DataFrame) -> None:
        """Writes a flat export of a lake (rows with their `version`, and whether its
        folder was `complete`) back as one folder per version and partition value.
        The table must be new. Complete folders get their marker last."""
        if self.versions(complete_only=False):
            raise ValueError(f"{self.path} already holds versions")
        cols = [c for c in self.schema.names if c != self.partition]
        export.select(*cols, "version", self.partition).hint("rebalance", "version", self.partition).write.mode(
            "append").partitionBy("version", self.partition).parquet(self.path)
        folders = export.groupBy("version", self.partition).agg(F.max("complete").alias("complete")).collect()
        for version, value, complete in folders:
            folder = f"{self.version_path(version)}/{self.folder_of((value,))}"
            self._made.add(folder)
            if complete:
                self._write_text(f"{folder}/_SUCCESS", "")
        self.refresh()

    def compact(self, keep_version_as: str | None = None, drop_copies: bool = False) -> int:
        """Rewrites the current state as one new version of fewer, larger files.

        The rebalance in write_version sizes output files to the adaptive
        advisory partition size, splitting a hot partition rather than
        writing it from one task. Earlier versions stay readable until the
        new one is complete. Returns the new version number.
        """
        version = self.reserve()
        cur = self.stored()
        if drop_copies:
            # Rows repeated whole within a folder are one row to every reader.
            cur = cur.distinct()
        if keep_version_as:
            # Rows keep the version that last changed them, as a data column.
            cur = cur.withColumn(keep_version_as, F.col("version"))
        cols = [c for c in cur.columns if c != "version"]
        (cur.select(*cols).hint("rebalance", *self.partitions)
         .write.mode("overwrite").partitionBy(*self.partitions).parquet(self.version_path(version)))
        self._record(version, list(self.current_folders()))
        return version
