"""Warehouse storage: layered Parquet tables with versioned, crash-safe replacement, and a
small ledger of finished work so that jobs resume after a stop.

Layout under ``root``::

    <layer>/<table>/v000001/           one Parquet data set per table version
    <layer>/<table>/v000001+<label>.*/ rows added to that version later
    _ledger/<name>/<entry>.json

A table's current version is its highest-numbered version directory holding Spark's
``_SUCCESS`` marker, so a replacement becomes visible only after its write commits and a
failed load leaves the previous version readable. Older versions are kept. Merge targets are
the exception: batches replace ranges of their rows in place (see ``plans.merge_targets``).
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")
_ADDITION = re.compile(r"^v(\d{6})\+([A-Za-z0-9_-]+)\.[0-9a-f]+$")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without one: it then gets a new temporary folder. A value set only as a session setting is also applied to the SparkContext, so that
    ``DataFrame.checkpoint()`` writes there too.
    """
    sc = spark.sparkContext
    # The setting comes first: Spark's own checkpoint folder has a new name in every application.
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    root = root or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder the cluster can reach"
        )
    return root.rstrip("/")


class Warehouse:
    """A session plus a root folder on any Hadoop filesystem.

    ``source_dir`` holds the source database: one Parquet data set per source table,
    named ``<source_table>.parquet`` (for example ``sales_trxn.parquet``).
    """

    def __init__(self, spark: SparkSession, root: str, source_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source_dir = source_dir.rstrip("/") if source_dir else None
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._read_entries: dict[str, dict] = {}  # a ledger entry never changes, so each is read once

    # ------------------------------------------------------------------ paths
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def child(self, name: str, source_dir: str | None = None) -> "Warehouse":
        """A warehouse rooted in a sub-folder, sharing this one's source database."""
        return Warehouse(self.spark, f"{self.root}/{name}", source_dir or self.source_dir)

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def versions(self, layer: str, name: str) -> list[int]:
        """The numbers of a table's committed versions, oldest first."""
        d = self._Path(self.table_dir(layer, name))
        if not self._fs.exists(d):
            return []
        out = []
        for st in self._fs.listStatus(d):
            m = _VERSION.match(st.getPath().getName())
            if m and self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_path(self, layer: str, name: str) -> str | None:
        versions = self.versions(layer, name)
        if not versions:
            return None
        return f"{self.table_dir(layer, name)}/v{versions[-1]:06d}"

    # ------------------------------------------------------------------ tables
    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no table {layer}/{name} under {self.root}")
        return self.spark.read.parquet(path, *self.additions(layer, name).values())

    def additions(self, layer: str, name: str) -> dict[str, str]:
        """Label and path of every committed addition to the current version of a table."""
        version = self.current_version(layer, name)
        out: dict[str, str] = {}
        for st in self._fs.listStatus(self._Path(self.table_dir(layer, name))):
            m = _ADDITION.match(st.getPath().getName())
            if m and int(m.group(1)) == version and self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                path = st.getPath().toString()
                out[m.group(2)] = min(path, out.get(m.group(2), path))
        return out

    def append(self, layer: str, name: str, df: DataFrame, label: str) -> DataFrame:
        """Add rows to a table without touching its earlier files, and return the table.

        The rows appear together once their write commits, or not at all. An addition that is
        there already under the same ``label`` is not made again, so a job can be repeated.
        """
        if label not in self.additions(layer, name):
            version = self.current_version(layer, name)
            df.write.mode("errorifexists").parquet(
                f"{self.table_dir(layer, name)}/v{version:06d}+{label}.{uuid.uuid4().hex}")
        return self.read(layer, name)

    def fingerprint(self, tables) -> str:
        """A digest of the names, sizes and change times of the files of source tables."""
        found = []
        for table in tables:
            path = self._Path(f"{self.source_dir}/{table}.parquet")
            fs = path.getFileSystem(self._conf)
            if fs.exists(path):
                found += [(table, st.getPath().getName(), st.getLen(), st.getModificationTime())
                          for st in fs.listStatus(path)]
        return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:12]

    def next_version(self, layer: str, name: str, ledger: str | None = None) -> int:
        """The number the next write of a table will take. Numbers of failed writes are not
        used again, nor are those that ``ledger`` announced for writes that never began."""
        existing = self._Path(self.table_dir(layer, name))
        taken = [e["version"] for e in self.entries(ledger).values()] if ledger else []
        if self._fs.exists(existing):
            for st in self._fs.listStatus(existing):
                m = _VERSION.match(st.getPath().getName())
                if m:
                    taken.append(int(m.group(1)))
        return (max(taken) + 1) if taken else 1

    def committed(self, layer: str, name: str, version: int) -> bool:
        return version in self.versions(layer, name)

    def read_version(self, layer: str, name: str, version: int) -> DataFrame:
        """A committed earlier version of a table (versions are kept)."""
        if not self.committed(layer, name, version):
            raise FileNotFoundError(f"no committed version {version} of {layer}/{name}")
        return self.spark.read.parquet(f"{self.table_dir(layer, name)}/v{version:06d}")

    def current_version(self, layer: str, name: str) -> int | None:
        versions = self.versions(layer, name)
        return versions[-1] if versions else None

    def replace(
        self, layer: str, name: str, df: DataFrame, version: int | None = None, partition_by: str | None = None,
    ) -> DataFrame | None:
        """Write ``df`` as the next version of a table and return the committed table (None for a
        partitioned one, which has no columns to read while it is empty).

        The write goes to a new version folder, so ``df`` may read the table it replaces;
        if the write fails, the previous version stays current.
        """
        nxt = version or self.next_version(layer, name)
        path = f"{self.table_dir(layer, name)}/v{nxt:06d}"
        if partition_by:
            df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
            return None
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------------ sources
    def source(self, spec) -> DataFrame:
        """Read a source table with its declared columns, in declared order."""
        if spec.name == "location_hierarchy":
            df = self.read("src", "location_hierarchy")
            return df.selectExpr("location_id as id", "sales_id", "store_id", "region_id", "country_id")
        if self.source_dir is None:
            raise RuntimeError("this warehouse has no source database")
        df = self.spark.read.parquet(f"{self.source_dir}/{spec.source_table}.parquet")
        return df.select(
            *[df[c.name].cast(c.spark_type).alias(c.name) for c in spec.columns]
        )

    # ------------------------------------------------------------------ ledger
    def _ledger_dir(self, ledger: str) -> str:
        return f"{self.root}/_ledger/{ledger}"

    def record(self, ledger: str, entry: str, payload: dict) -> None:
        """Record a finished unit of work; the entry becomes visible atomically."""
        safe = re.sub(r"[^A-Za-z0-9_.=-]", "_", entry)
        final = self._Path(f"{self._ledger_dir(ledger)}/{safe}.json")
        if self._fs.exists(final):
            return
        tmp = self._Path(f"{self._ledger_dir(ledger)}/.{safe}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        body = json.dumps({"entry": entry, **payload}, sort_keys=True, default=str)
        out.write(bytearray(body.encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)

    def entries(self, ledger: str) -> dict[str, dict]:
        d = self._Path(self._ledger_dir(ledger))
        if not self._fs.exists(d):
            return {}
        out = {}
        IOUtils = self.spark._jvm.org.apache.commons.io.IOUtils
        for st in self._fs.listStatus(d):
            name = st.getPath().getName()
            if name.startswith(".") or not name.endswith(".json"):
                continue
            path = f"{self._ledger_dir(ledger)}/{name}"
            if path not in self._read_entries:
                stream = self._fs.open(st.getPath())
                try:
                    self._read_entries[path] = json.loads(IOUtils.toString(stream, "UTF-8"))
                finally:
                    stream.close()
            body = self._read_entries[path]
            out[body["entry"]] = dict(body)
        return out
