"""Layer refresh jobs: rebuild the cleaned layer and the star schema in a store."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.layout import TARGET_FILE_BYTES, dealt_by_key
from strata.plans import gold, silver
from strata.plans.maintenance import compact_table
from strata.session import run_concurrently
from strata.sources.feeds import RAW_TABLES
from strata.sources.store import TableStore


def _count_rows(store: TableStore, layer: str, name: str, label: str = "table_name") -> DataFrame:
    return store.table(layer, name).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias(label), "rows"
    )


def dealt_tables(raw: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], set[str]]:
    """The raw tables, large ones dealt by the cluster key of their cleaned table, and the names of the cleaned tables of those.

    Cleaning keeps the rows of a key where they are, so each row moves once.
    """
    sources = silver.CLEAN_SOURCES
    found = run_concurrently([lambda name=name: dealt_by_key(raw[sources[name]], silver.CLEAN_CLUSTER_KEYS[name]) for name in sources])
    dealt = {name: df for name, df in zip(sources, found, strict=True) if df is not None}
    return {**raw, **{sources[name]: df for name, df in dealt.items()}}, set(dealt)


def sorted_tables(clean: dict[str, DataFrame], dealt: set[str]) -> dict[str, DataFrame]:
    """The cleaned tables, those of dealt raw tables sorted within their partitions."""
    return clean | {name: clean[name].sortWithinPartitions(silver.CLEAN_CLUSTER_KEYS[name]) for name in dealt}


def silver_refresh(store: TableStore, raw: dict[str, DataFrame] | None = None,
                   profile: str = silver.INTENDED) -> DataFrame:
    """Rewrite all eleven cleaned tables from the raw tables, replacing old contents.

    ``raw`` defaults to the store's bronze tables.  Seven tables are laid
    out by their cluster key as they are written (files sized for reading,
    keys disjoint), which also leaves them compact.  The tables are written
    side by side (``run_concurrently``).  Returns
    (table_name, rows) per written table, read back from the store.
    """
    if raw is None:
        raw = {name: store.read("bronze", name) for name in RAW_TABLES}
    raw, laid_out = dealt_tables(raw)
    clean = sorted_tables(silver.cleaned_tables(store.spark, raw, profile), laid_out)

    def write(name: str):
        key = silver.CLEAN_CLUSTER_KEYS.get(name)
        return lambda: store.write(clean[name], "silver", name, cluster_by=[key] if key else None, laid_out=name in laid_out)

    run_concurrently([write(name) for name in silver.CLEAN_TABLES])
    return reduce(DataFrame.unionByName, [_count_rows(store, "silver", n) for n in silver.CLEAN_TABLES])


def write_star_schema(store: TableStore, clean: dict[str, DataFrame] | None = None, laid_out: Collection[str] = ()) -> None:
    """Write the ten published tables, clustered by key and compacted, side by side.

    ``clean`` defaults to the store's cleaned tables.  Those that are clustered
    by the published table's key are projected file by file.  The others are
    only read and projected too, so their rows are laid out without storing them
    in between.  ``laid_out`` names the tables in ``clean`` of which each
    partition holds a sorted range of the key.
    """
    sizes = {}
    if clean is None:
        clean, laid_out = {name: store.read("silver", name) for name in silver.CLEAN_TABLES}, set()
        for name, source in gold.GOLD_SOURCES.items():
            size = store.stored_bytes("silver", source)
            # Smaller tables are written as one file anyway.
            sizes[name] = size if size > TARGET_FILE_BYTES // 4 else None
            if name in gold.PROJECTIONS and store.cluster_key("silver", source) == [gold.GOLD_CLUSTER_KEYS[name]]:
                clean[source] = store.read_by_file("silver", source)
                laid_out.add(source)
    tables = gold.star_schema(clean)

    def write(name: str):
        def job() -> None:
            store.write(tables[name], "gold", name, cluster_by=[gold.GOLD_CLUSTER_KEYS[name]], stored_bytes=sizes.get(name),
                        laid_out=name in gold.PROJECTIONS and gold.GOLD_SOURCES[name] in laid_out)
            # Files of about the right size stay: their rows have only just been laid out.
            compact_table(store, "gold", name, slack=2)
        return job

    run_concurrently([write(name) for name in gold.DIMENSIONS + gold.FACTS])


def gold_refresh(store: TableStore) -> DataFrame:
    """Rebuild the ten published tables from the stored cleaned tables and define the views.

    All tables become current at once, so a failure leaves the previous ones
    readable and no reader of a snapshot sees old and new ones together.
    Returns (name, kind, rows, cluster_key) per object.
    """
    draft = store.draft()
    write_star_schema(draft)
    draft.publish()
    for name in gold.VIEWS:
        store.define_view("gold", name, gold.VIEW_SQL[name])
    parts = []
    for name in gold.DIMENSIONS + gold.FACTS:
        parts.append(_count_rows(store, "gold", name, "name").select(
            "name", F.lit("table").alias("kind"), "rows",
            F.lit(gold.GOLD_CLUSTER_KEYS[name]).alias("cluster_key")))
    for name in gold.VIEWS:
        parts.append(_count_rows(store, "gold", name, "name").select(
            "name", F.lit("view").alias("kind"), "rows", F.lit(None).cast("string").alias("cluster_key")))
    return reduce(DataFrame.unionByName, parts)


def full_refresh(store: TableStore, landing_root: str, mode: str = "batch",
                 profile: str = silver.INTENDED) -> DataFrame:
    """Landing files to raw, cleaned and published tables, each step after the previous one ends.

    ``mode`` is ``batch`` (full reload of every feed) or ``incremental``
    (new files only, through the stream loads).  All locations derive from
    the store's root.  Returns (layer, name, rows) per table or view written.
    """
    from strata.plans.bronze import load_batch
    from strata.sources.feeds import FEEDS
    from strata.streaming.ingest import load_incremental

    if mode == "batch":
        load_batch(store, landing_root)
    elif mode == "incremental":
        load_incremental(store, landing_root)
    else:
        raise ValueError(f"unknown load mode {mode!r}; use batch or incremental")
    silver_rows = silver_refresh(store, profile=profile)
    gold_rows = gold_refresh(store)
    bronze_rows = [
        store.read("bronze", f.table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("bronze").alias("layer"), F.lit(f.table).alias("name"), "rows")
        for f in FEEDS
    ]
    return reduce(DataFrame.unionByName, [
        *bronze_rows,
        silver_rows.select(F.lit("silver").alias("layer"), F.col("table_name").alias("name"), "rows"),
        gold_rows.select(F.lit("gold").alias("layer"), "name", "rows"),
    ])
