"""A layered table store on Parquet with safe replacement.

Layout under one root::

    <root>/<layer>/<table>/v00000001/   one complete version of the table
    <root>/<layer>/<table>/v00000002/   ...
    <root>/<layer>/_views/<view>.sql    stored view definitions

A version folder counts only once it holds ``_SUCCESS``, which Spark's
committer writes after every data file is in place.  Readers therefore see
the newest complete version; a failed or running write leaves the previous
version readable, and readers that already resolved an older version keep
reading it (old versions are never removed by a write).  One writer per
table is assumed.

Several tables are published together through a ``draft``.  Its versions are
named ``v00000003-<draft>`` and count only once ``<root>/_publications/<draft>``
exists, so creating that one file switches all of them.

Each table is also registered in Spark's catalog as ``<namespace><layer>.<table>``
pointing at its current version, so SQL and stored views resolve by name
and see a replacement once it is committed.  ``open`` re-registers
everything, e.g. in a new session.
"""

from __future__ import annotations

import json
import math
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import layout
from strata.session import scratch_folder, written
from strata.sources import fs

LAYERS = ("bronze", "silver", "gold")
_VERSION = re.compile(r"^v(\d{8})(?:-([0-9a-f]{32}))?$")
_META = "_strata_table.json"
# Metadata of a stream-loaded column that is stored as text and typed by its values when read.
VALUE_KINDS = "value_kinds"


def _plain(path: str) -> str:
    """A path without its scheme, as listings spell the same folder in several ways."""
    return re.sub(r"^[a-z0-9]+:/*", "/", path)


class TableStore:
    def __init__(self, spark: SparkSession, root: str, namespace: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        if namespace and not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"bad namespace {namespace!r}")
        self.namespace = namespace
        # Version folders that this object wrote; no others are ever deleted.
        self._written: set[str] = set()
        # Publications that this object sees; None looks them up at each read.
        self._seen: frozenset[str] | None = None

    # ---- naming -----------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def base_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def generation(self, layer: str, name: str) -> int:
        text = fs.read_text(self.spark, f"{self.base_dir(layer, name)}/_generation")
        return int(text) if text else 0

    def table_dir(self, layer: str, name: str) -> str:
        """Folder of the table's current generation (a reset starts a new one)."""
        g = self.generation(layer, name)
        base = self.base_dir(layer, name)
        return base if g == 0 else f"{base}/g{g:04d}"

    def state_dir(self, layer: str, name: str) -> str:
        """Folder for a table's load state (stored schema, stream progress)."""
        return f"{self.root}/_state/{layer}/{name}/g{self.generation(layer, name):04d}"

    def stream_dir(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/stream"

    def load_mode(self, layer: str, name: str) -> str | None:
        """``batch`` or ``stream``: how the table's current generation is loaded."""
        text = fs.read_text(self.spark, f"{self.table_dir(layer, name)}/_load_mode")
        return text.strip() if text else None

    def claim_load_mode(self, layer: str, name: str, mode: str) -> None:
        """Record how a table is loaded; refuse to switch modes without a reset.

        A table loaded in full and then incrementally (or the reverse) would
        load each landing file twice, so the switch needs ``reset``.
        """
        current = self.load_mode(layer, name)
        if current and current != mode:
            raise RuntimeError(
                f"{layer}.{name} was last loaded in {current} mode; reset it before a {mode} load")
        if current is None:
            fs.write_text(self.spark, f"{self.table_dir(layer, name)}/_load_mode", mode)

    def reset(self, layer: str, name: str) -> None:
        """Start a new, empty generation of a table and its load state.

        Earlier generations stay on storage untouched; readers simply stop
        seeing them.
        """
        g = self.generation(layer, name) + 1
        fs.write_text(self.spark, f"{self.base_dir(layer, name)}/_generation", str(g))
        db_table = self.qualified(layer, name)
        if self.spark.catalog.tableExists(db_table):
            self.spark.sql(f"DROP TABLE {db_table}")

    def sql_names(self) -> dict[str, str]:
        """Database names to format into stored SQL: ``{gold}`` and friends."""
        return {layer: self.database(layer) for layer in LAYERS}

    # ---- versions ---------------------------------------------------------
    def versions(self, layer: str, name: str) -> list[str]:
        """Committed version folders, oldest first."""
        if self.load_mode(layer, name) == "stream":
            return []
        found = [(match.group(2), path) for match, path in self._version_folders(layer, name)]
        published = self._publications() if any(draft for draft, _ in found) else frozenset()
        return [path for draft, path in found if (draft is None or draft in published) and fs.exists(self.spark, f"{path}/_SUCCESS")]

    def _version_folders(self, layer: str, name: str) -> list[tuple[re.Match, str]]:
        """All version folders of a table in order, whether they count or not."""
        return [(match, entry.path) for entry in fs.list_dir(self.spark, self.table_dir(layer, name))
                if entry.is_dir and (match := _VERSION.match(entry.name))]

    def _publications(self) -> frozenset[str]:
        if self._seen is not None:
            return self._seen
        return frozenset(f.name for f in fs.data_files(self.spark, f"{self.root}/_publications"))

    def current(self, layer: str, name: str) -> str | None:
        found = self.versions(layer, name)
        return found[-1] if found else None

    def exists(self, layer: str, name: str) -> bool:
        if self.load_mode(layer, name) == "stream":
            return self.stream_schema(layer, name) is not None
        return self.current(layer, name) is not None

    def stream_schema(self, layer: str, name: str):
        """Stored schema of a stream-loaded table (widened as columns arrive)."""
        from pyspark.sql.types import StructType

        text = fs.read_text(self.spark, f"{self.state_dir(layer, name)}/schema.json")
        return StructType.fromJson(json.loads(text)) if text else None

    def _next_version(self, layer: str, name: str) -> str:
        numbers = [int(match.group(1)) for match, _ in self._version_folders(layer, name)]
        return f"{self.table_dir(layer, name)}/v{(max(numbers, default=0) + 1):08d}"

    def meta(self, layer: str, name: str) -> dict:
        path = self.current(layer, name)
        if path is None:
            return {}
        text = fs.read_text(self.spark, f"{path}/{_META}")
        return json.loads(text) if text else {}

    def cluster_key(self, layer: str, name: str) -> list[str]:
        return list(self.meta(layer, name).get("cluster_by") or [])

    # ---- read / write -----------------------------------------------------
    def read(self, layer: str, name: str) -> DataFrame:
        if self.load_mode(layer, name) == "stream":
            return self._read_stream_table(layer, name)
        path = self.current(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(path)

    def read_by_file(self, layer: str, name: str) -> DataFrame:
        """The table with one partition for each data file.

        What is only filtered and projected from it keeps the table's layout
        when it is written with ``laid_out``.
        """
        # The settings that decide how files are cut and packed hold for a session, so this read has its own.
        session = self.spark.newSession()
        whole = str(1 << 40)
        for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
            session.conf.set(setting, whole)
        session.conf.set("spark.sql.session.timeZone", self.spark.conf.get("spark.sql.session.timeZone"))
        return session.read.parquet(self.current(layer, name))

    def _read_stream_table(self, layer: str, name: str) -> DataFrame:
        """Union of the table's batch folders, read with the stored schema.

        Older batches lack columns added later; reading them with the widened
        schema makes those columns null.  Columns beyond the feed's own are
        stored as text and cast here.  The batch number is hidden.
        """
        from pyspark.sql.types import LongType, StringType, StructField, StructType

        schema = self.stream_schema(layer, name)
        folder = self.stream_dir(layer, name)
        if schema is None:
            raise FileNotFoundError(f"{layer}.{name} has no stored schema yet")
        if not any(e.is_dir for e in fs.list_dir(self.spark, folder)):
            return self.spark.createDataFrame([], schema)
        stored = [StructField(f.name, StringType()) if VALUE_KINDS in f.metadata else f for f in schema.fields]
        rows = self.spark.read.schema(StructType([*stored, StructField("batch_id", LongType())])).parquet(folder)
        return rows.select(*[F.col(f.name).cast(f.dataType) if VALUE_KINDS in f.metadata else f.name for f in schema.fields])

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        cluster_by: list[str] | str | None = None,
        merge_schema: bool = False,
        target_file_bytes: int = layout.TARGET_FILE_BYTES,
        num_files: int | None = None,
        stored_bytes: int | None = None,
        two_keys: bool = False,
        laid_out: bool = False,
    ) -> str:
        """Replace a table's rows (and schema) with ``df``; returns the new version path.

        ``merge_schema`` keeps every column of the previous version: old
        columns first in their order, then new ones; columns missing from
        ``df`` read as null.  ``cluster_by`` lays rows out by key; when not
        given, the key recorded with the previous version is kept.  Several keys
        order rows by the first, then the second and so on; ``two_keys`` lays
        them out so that filters on either of two keys skip files.

        The plan of ``df`` runs once.  Laying rows out takes several passes, so
        those of a table beyond one file go over a stored copy, unless the
        caller says with ``stored_bytes`` that ``df`` only reads files of that size.
        With ``laid_out``, each partition of ``df`` already holds a sorted range of
        the key and becomes one file.
        """
        previous = self.current(layer, name)
        if isinstance(cluster_by, str):
            cluster_by = [cluster_by]
        if cluster_by is None and previous is not None:
            cluster_by = self.cluster_key(layer, name) or None
            two_keys = self.meta(layer, name).get("two_keys", False)
        if merge_schema and previous is not None:
            old = self.spark.read.parquet(previous)
            kept = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in old.schema.fields]
            df = df.select(*kept, *[c for c in df.columns if c not in old.columns])
        copy = None
        if cluster_by and not laid_out:
            if stored_bytes is None and (two_keys or num_files or not layout.fits_one_file(df, target_file_bytes)):
                copy = f"{scratch_folder(self.spark, 'unordered')}/rows"
                df = written(df, copy)
                stored_bytes = sum(f.size for f in fs.data_files(self.spark, copy, ".parquet"))
            if two_keys:
                df = layout.cluster_by_two(df, *cluster_by, num_files or math.ceil(stored_bytes / target_file_bytes))
            else:
                df = layout.cluster(df, cluster_by, num_files=num_files, target_bytes=target_file_bytes, total_bytes=stored_bytes)
        elif num_files is not None and not laid_out:
            df = df.repartition(num_files)
        target = self._next_version(layer, name)
        self._written.add(target)
        fs.mkdirs(self.spark, target)
        fs.write_text(self.spark, f"{target}/{_META}", json.dumps(
            {"cluster_by": cluster_by or [], "two_keys": two_keys, "schema": df.schema.jsonValue()}))
        df.write.mode("append").option("compression", layout.COMPRESSION).parquet(target)
        if copy:
            fs.delete(self.spark, copy)
        self.register(layer, name)
        return target

    # ---- several tables at once -------------------------------------------
    def draft(self) -> "Draft":
        """The same tables, with writes that readers see only after ``publish``, all at once."""
        return Draft(self)

    def snapshot(self) -> "TableStore":
        """A store for reading several tables: publications that follow don't change what it reads."""
        view = TableStore(self.spark, self.root, self.namespace)
        view._seen = self._publications()
        return view

    def old_versions(self) -> list[str]:
        """Version folders that readers don't use, over all tables: superseded, abandoned or still being written."""
        found = []
        for layer in LAYERS:
            for entry in fs.list_dir(self.spark, f"{self.root}/{layer}"):
                if entry.is_dir and not entry.name.startswith("_"):
                    current = self.current(layer, entry.name)
                    found += [path for _, path in self._version_folders(layer, entry.name) if path != current]
        return found

    def drop_own_old_versions(self) -> None:
        """Delete unused versions that this object and its drafts wrote; their readers and writers must have ended."""
        own = {_plain(path) for path in self._written}
        for path in self.old_versions():
            if _plain(path) in own:
                fs.delete(self.spark, path)

    # ---- catalog ----------------------------------------------------------
    def register(self, layer: str, name: str) -> None:
        """Point the catalog table at the current version."""
        path = self.current(layer, name)
        if path is None:
            return
        db = self.database(layer)
        qualified = self.qualified(layer, name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        keys = self.cluster_key(layer, name)
        if self.spark.catalog.tableExists(qualified):
            current_schema = self.spark.table(qualified).schema
            new_schema = self.spark.read.parquet(path).schema
            if current_schema == new_schema:
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
                self.spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('strata.cluster_by' = '{','.join(keys)}')")
                self.spark.sql(f"REFRESH TABLE {qualified}")
                return
            self.spark.sql(f"DROP TABLE {qualified}")
        props = f" TBLPROPERTIES ('strata.cluster_by' = '{','.join(keys)}')" if keys else ""
        self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'{props}")

    def table(self, layer: str, name: str) -> DataFrame:
        """Read through the catalog (tables and views); stream-loaded tables by path."""
        if self.load_mode(layer, name) == "stream":
            return self._read_stream_table(layer, name)
        return self.spark.table(self.qualified(layer, name))

    def define_view(self, layer: str, name: str, sql: str) -> None:
        """Create or replace a stored view; ``{gold}``-style names are filled in."""
        body = sql.format(**self.sql_names())
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {body}")
        fs.write_text(self.spark, f"{self.root}/{layer}/_views/{name}.sql", sql)

    def open(self) -> "TableStore":
        """Register every committed table and stored view found under the root."""
        for layer in LAYERS:
            for entry in fs.list_dir(self.spark, f"{self.root}/{layer}"):
                if entry.is_dir and not entry.name.startswith("_"):
                    self.register(layer, entry.name)
        for layer in LAYERS:
            for entry in fs.list_dir(self.spark, f"{self.root}/{layer}/_views"):
                if entry.name.endswith(".sql"):
                    sql = fs.read_text(self.spark, entry.path)
                    self.define_view(layer, entry.name[:-4], sql)
        return self

    def row_count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()

    def stored_bytes(self, layer: str, name: str) -> int:
        return sum(f.size for f in fs.data_files(self.spark, self.current(layer, name), ".parquet"))

    def file_count(self, layer: str, name: str) -> int:
        return len(fs.data_files(self.spark, self.current(layer, name), ".parquet"))


class Draft(TableStore):
    """New versions of several tables that become current together.

    It reads its own versions where it has written some, and what the store
    has published elsewhere.  If it is never published, nothing changes for
    readers.  The catalog's names follow table by table right after a
    publication; read through ``snapshot`` where tables must match.
    """

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root, store.namespace)
        self._store, self._id = store, uuid.uuid4().hex
        self._written = store._written
        self._changed: set[tuple[str, str]] = set()

    def _publications(self) -> frozenset[str]:
        return self._store._publications() | {self._id}

    def _next_version(self, layer: str, name: str) -> str:
        return f"{super()._next_version(layer, name)}-{self._id}"

    def register(self, layer: str, name: str) -> None:
        self._changed.add((layer, name))

    def table(self, layer: str, name: str) -> DataFrame:
        return self.read(layer, name)

    def define_view(self, layer: str, name: str, sql: str) -> None:
        raise NotImplementedError("define views in the store: they always read what is current")

    def publish(self) -> None:
        """Make every table written here current."""
        fs.write_text(self.spark, f"{self.root}/_publications/{self._id}", "")
        for layer, name in sorted(self._changed):
            self._store.register(layer, name)

    def discard(self) -> None:
        """Delete what was written here; only for drafts that are not published."""
        for path in [path for path in self._written if path.endswith(self._id)]:
            fs.delete(self.spark, path)
            self._written.remove(path)


def file_key_ranges(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Min and max of ``key`` per data file of a folder, to check a layout."""
    df = spark.read.parquet(path)
    return df.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("rows")
    )
