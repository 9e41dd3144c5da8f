"""A table of sorted files that changes file by file and keeps numbered versions.

``TableStore`` replaces whole tables.  This one suits tables that change a
little at a time: a version is a list of Parquet files, and a new version names
the files of the one before wherever their rows are the same::

    <root>/data/<write>/part-....parquet     files, never changed once written
    <root>/versions/0000000001.json          one version: its files, in runs

A version appears when its list gets its final name, so readers see all of a
change or none.  Two writers can't publish the same number; the later one fails.

Files are kept in runs.  Within a run, key ranges don't overlap, so a key lies
in at most one file a run (more if it is larger than a file).  Arriving rows form a new run, which
takes in earlier ones that are not much larger.  Runs then grow geometrically:
their number and the times that a row is written again grow with the logarithm
of the table.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators import layout
from strata.session import scratch_folder, written
from strata.sources import fs

# An older run is merged with a newer one unless it has this many times its rows.
RUN_GROWTH = 1.5


class KeptTable:
    def __init__(self, spark: SparkSession, root: str, key: str, target_file_bytes: int = layout.TARGET_FILE_BYTES):
        self.spark, self.root, self.key, self.target_file_bytes = spark, root.rstrip("/"), key, target_file_bytes
        # Files and lists that this object wrote; no others are ever deleted.
        self._written: set[str] = set()
        # Least and greatest key by file name; files never change, so each is looked through once.
        self._ranges: dict[str, tuple] = {}

    # ---- versions ---------------------------------------------------------
    def versions(self) -> list[int]:
        return [int(f.name.removesuffix(".json")) for f in fs.data_files(self.spark, f"{self.root}/versions", ".json")]

    def _list_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"

    def state(self, number: int | None = None) -> dict:
        """A version's schema, key and runs of files; the newest version without a number."""
        known = self.versions()
        if number is None and not known:
            return {"schema": None, "key": self.key, "runs": []}
        text = fs.read_text(self.spark, self._list_path(max(known) if number is None else number))
        if text is None:
            raise FileNotFoundError(f"{self.root} has no version {number}")
        return json.loads(text)

    def _publish(self, schema: dict, runs: list[list[dict]]) -> int:
        number = max(self.versions(), default=0) + 1
        path, hidden = self._list_path(number), f"{self.root}/versions/_{uuid.uuid4().hex}"
        fs.mkdirs(self.spark, f"{self.root}/versions")
        fs.write_text(self.spark, hidden, json.dumps({"schema": schema, "key": self.key, "runs": [run for run in runs if run]}))
        if not fs.rename(self.spark, hidden, path):
            raise RuntimeError(f"another writer has published {path}")
        self._written.add(path)
        return number

    def read(self, number: int | None = None) -> DataFrame:
        state = self.state(number)
        if state["schema"] is None:
            raise FileNotFoundError(f"{self.root} has no version yet")
        return self._read_files(state["schema"], [f for run in state["runs"] for f in run])

    def _read_files(self, schema: dict, files: list[dict]) -> DataFrame:
        struct = StructType.fromJson(schema)
        if not files:
            return self.spark.createDataFrame([], struct)
        return self.spark.read.schema(struct).parquet(*[f"{self.root}/data/{f['path']}" for f in files])

    # ---- changes ----------------------------------------------------------
    def _write_run(self, df: DataFrame, stored: str | None = None) -> list[dict]:
        """Write rows as files with disjoint key ranges; their paths and row counts.

        ``stored`` is the folder of files that ``df`` reads, if it does nothing else.
        """
        folder = uuid.uuid4().hex
        copy = None
        if not stored and not layout.fits_one_file(df, self.target_file_bytes):
            # The layout takes several passes; they go over a stored copy.
            copy = f"{scratch_folder(self.spark, 'unordered')}/rows"
            df = written(df, copy)
        size = sum(f.size for f in fs.data_files(self.spark, copy or stored, ".parquet")) if copy or stored else None
        if stored and size <= self.target_file_bytes // 4:
            size = None
        path = f"{self.root}/data/{folder}"
        layout.cluster(df, [self.key], target_bytes=self.target_file_bytes, total_bytes=size).write.parquet(path, compression=layout.COMPRESSION)
        if copy:
            fs.delete(self.spark, copy)
        # One row per file; counting reads no columns.
        counts = self.spark.read.schema(df.schema).parquet(path).groupBy(F.col("_metadata.file_name").alias("name")).count().collect()
        self._written |= {f"{folder}/{r['name']}" for r in counts}
        return [{"path": f"{folder}/{r['name']}", "rows": r["count"]} for r in sorted(counts)]

    def replace(self, df: DataFrame) -> int:
        """A new version with the rows and columns of ``df``."""
        return self._publish(df.schema.jsonValue(), [self._write_run(df)])

    def append(self, df: DataFrame) -> int:
        """A new version with more rows; returns how many rows were written, older ones included."""
        state = self.state()
        schema, runs = state["schema"] or df.schema.jsonValue(), state["runs"]
        rows, taken = df.count(), []
        while runs and sum(f["rows"] for f in runs[-1]) < RUN_GROWTH * rows:
            taken += runs[-1]
            rows += sum(f["rows"] for f in runs[-1])
            runs = runs[:-1]
        merged = df.select(*StructType.fromJson(schema).names)
        self._publish(schema, [*runs, self._write_run(self._read_files(schema, taken).unionByName(merged) if taken else merged)])
        return rows

    def update_to(self, df: DataFrame) -> DataFrame:
        """Bring the table to the rows of ``df`` by rewriting only files that hold rows of a changed key.

        Returns the changed keys, as stored: the key, ``change`` (insert, update
        or delete), ``rows_before`` and ``rows_after``.  The rows of a key are
        compared in all columns, with repeats and without regard to order.
        Without a change, no version is added.
        """
        state = self.state()
        old, columns = self.read(), df.columns
        if sorted(old.columns) != sorted(columns):
            raise ValueError(f"columns differ: {old.columns} and {columns}; use replace")
        copy = f"{scratch_folder(self.spark, 'update')}/rows"
        df = written(df, copy, layout.COMPRESSION)
        if not state["runs"]:
            # Nothing to compare with: every key is new.
            changes = written(df.groupBy(self.key).agg(F.count("*").alias("rows_after")).select(
                self.key, F.lit("insert").alias("change"), F.lit(0).cast("bigint").alias("rows_before"), "rows_after"),
                f"{self.root}/changes/{uuid.uuid4().hex}", layout.COMPRESSION)
            if not changes.isEmpty():
                self._publish(state["schema"], [self._write_run(df.select(*old.columns), copy)])
            fs.delete(self.spark, copy)
            return changes
        before, after = F.sum("_old"), F.sum("_new")
        both = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionAll(
            df.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
        # Equal rows fold before the shuffle, and again per key.
        compared = both.groupBy(*columns).agg(before.alias("_old"), after.alias("_new")).groupBy(self.key).agg(
            before.alias("rows_before"), after.alias("rows_after"), F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"))
        kind = F.when(F.col("rows_before") == 0, "insert").when(F.col("rows_after") == 0, "delete").otherwise("update")
        changes = written(compared.where("_differs").select(self.key, kind.alias("change"), "rows_before", "rows_after"),
                          f"{self.root}/changes/{uuid.uuid4().hex}", layout.COMPRESSION)
        if changes.isEmpty():
            fs.delete(self.spark, copy)
            return changes
        keys = changes.select(F.col(self.key).alias("_changed"))
        same = F.col(self.key).eqNullSafe(F.col("_changed"))
        held = old.select(self.key, F.col("_metadata.file_name").alias("_name")).join(keys, same, "left_semi")
        names = {r["_name"] for r in held.select("_name").distinct().collect()}  # at most one row per file
        touched = [f for run in state["runs"] for f in run if f["path"].rsplit("/", 1)[1] in names]
        rest = self._read_files(state["schema"], touched).join(keys, same, "left_anti")
        new = df.join(keys, same, "left_semi").select(*old.columns)
        kept = [[f for f in run if f not in touched] for run in state["runs"]]
        self._publish(state["schema"], [*kept, self._write_run(rest.unionAll(new))])
        fs.delete(self.spark, copy)
        return changes

    def roll_back(self, number: int) -> int:
        """A new version with the files of an earlier one; nothing is copied or removed."""
        state = self.state(number)
        return self._publish(state["schema"], state["runs"])

    def keep_newest(self, count: int) -> list[int]:
        """Remove all but the newest versions, and the files that only those used; returns the removed numbers.

        Only what this object wrote goes.  Lists go first: a clean-up that stops
        midway leaves files that no version names, which the next one removes.
        """
        if count < 1:
            raise ValueError("the newest version always stays")
        removed = [n for n in self.versions()[:-count] if any(p.endswith(f"{n:010d}.json") for p in self._written)]
        for number in removed:
            fs.delete(self.spark, self._list_path(number))
            self._written.discard(self._list_path(number))
        used = {f["path"] for number in self.versions() for run in self.state(number)["runs"] for f in run}
        for path in [p for p in self._written if p.endswith(".parquet") and p not in used]:
            fs.delete(self.spark, f"{self.root}/data/{path}")
            self._written.discard(path)
        return removed

    def overlap(self) -> int:
        """The greatest number of files that one key of the table falls strictly inside of."""
        state = self.state()
        files = {f["path"].rsplit("/", 1)[1]: f for run in state["runs"] for f in run}
        if not files:
            return 0
        self._ranges = {name: ends for name, ends in self._ranges.items() if name in files}
        if new := [f for name, f in files.items() if name not in self._ranges]:
            found = self._read_files(state["schema"], new).groupBy(F.col("_metadata.file_name").alias("name")).agg(
                F.min(self.key).alias("low"), F.max(self.key).alias("high")).collect()
            self._ranges |= {r["name"]: (r["low"], r["high"]) for r in found}
        # Two ends per file.  Each end is itself a key of the table.
        ranges = [(low, high) for low, high in self._ranges.values() if low != high]
        opens, closes = Counter(low for low, _ in ranges), Counter(high for _, high in ranges)
        points = sorted(opens | closes)
        inside, most, between = 0, 0, []
        for point, following in pairwise(points):
            inside -= closes[point]
            most = max(most, inside)
            inside += opens[point]
            between.append((inside, point, following))
        # Between two ends there may be no key, so the fullest stretches are looked up.
        for files, low, high in sorted(between, reverse=True):
            if files <= most:
                break
            if not self.read().where((F.col(self.key) > low) & (F.col(self.key) < high)).isEmpty():
                return files
        return most
