"""strata: a PySpark engine for layered e-commerce data.

Landing CSV feeds are loaded into raw tables (in full or incrementally),
cleaned into typed, deduplicated tables and published as a clustered star
schema with analytical views on top.  Everything runs as Spark DataFrame,
SQL and Structured Streaming jobs.

Subpackages:

* ``sources``   - feed definitions, raw-table and CSV readers, the table store
* ``functions`` - column expressions (label codes, money, text, time, geo)
* ``operators`` - reusable DataFrame operators (dedup, joins, layout, graph)
* ``plans``     - the cleaning, star-schema and analytics jobs
* ``streaming`` - incremental loads and stateful stream jobs
"""

from strata.session import build_session, work_root

__all__ = ["build_session", "work_root"]
