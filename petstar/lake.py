"""Written star schema and marts of one source folder, built once per session.

The star and marts are written as Parquet tables under the lake folder and read back,
so every later query starts from compact columnar files with file-size statistics, and
a lost executor never forces a recompute of the joins that produced them. Every build writes
to a folder of its own, so runs side by side don't disturb each other, and tables that are
still being read stay as they are.
"""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from petstar.operators.joins import size_bound
from petstar.plans import incremental as INC
from petstar.plans import marts as M
from petstar.plans import star as S
from petstar.schemas import STAR_TABLES
from petstar.session import modified_at, new_output
from petstar.sources.tables import read_flat

# Namespace of the published marts and report views.
REPORTS = "reports"

_LOCK = threading.RLock()
_BUILT: dict[tuple, dict[str, DataFrame]] = {}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as a new Parquet table at `path` and return it read back."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each table to its folder under `out_dir`, side by side, and return them read back."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(write_table, df, os.path.join(out_dir, name)) for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def build_star(flat: DataFrame, out_dir: str, broadcast_limit: int | None = None) -> dict[str, DataFrame]:
    """Build the six dimensions and the fact from `flat`, write them under the new folder `out_dir`, return them read back."""
    builders = {
        "dim_customer": S.dim_customer,
        "dim_seller": S.dim_seller,
        "dim_product": S.dim_product,
        "dim_store": S.dim_store,
        "dim_supplier": S.dim_supplier,
        "dim_date": S.dim_date,
    }

    def build_one(name: str, build) -> tuple[DataFrame, int | None]:
        table = write_table(build(flat), os.path.join(out_dir, name))
        # Measure the fact join's lookup right away, while other dimensions still build.
        size = size_bound(S.fact_lookup(name, table)) if name in S.FACT_LOOKUPS else None
        return table, size

    # The six dimensions are independent: their jobs run side by side and share the executors.
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(build_one, name, build) for name, build in builders.items()}
        built = {name: f.result() for name, f in futures.items()}
    tables: dict[str, DataFrame] = {name: table for name, (table, _) in built.items()}
    sizes = {name: size for name, (_, size) in built.items() if size is not None}
    fact = S.fact_sales(
        flat,
        tables["dim_customer"],
        tables["dim_seller"],
        tables["dim_product"],
        tables["dim_store"],
        tables["dim_supplier"],
        broadcast_limit,
        sizes,
    )
    tables["fact_sales"] = write_table(fact, os.path.join(out_dir, "fact_sales"))
    return {name: tables[name] for name in STAR_TABLES}


def build_marts(star: dict[str, DataFrame], out_dir: str, broadcast_limit: int | None = None) -> dict[str, DataFrame]:
    """Build rep1..rep6 from the star, write them under the new folder `out_dir`, return them read back."""
    fact = star["fact_sales"]
    plans = {
        "rep1": M.mart_product_sales(fact, star["dim_product"], broadcast_limit),
        **M.grouped_marts({name: M.mart_totals(fact, name) for name in M.TOTALS_BY}, star),
    }
    return write_tables(plans, out_dir)


def _key(spark: SparkSession, source_dir: str, kind: str) -> tuple:
    """Names a build of this session; another one is made when the source table has changed."""
    flat = os.path.join(source_dir, "pet_sales_flat.parquet")
    return spark.sparkContext.applicationId, source_dir, modified_at(spark, flat), kind


def _memo(spark: SparkSession, source_dir: str, kind: str, build) -> dict[str, DataFrame]:
    key = _key(spark, source_dir, kind)
    with _LOCK:
        if key not in _BUILT:
            _BUILT[key] = build()
        return _BUILT[key]


def rebuild_star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Build and write the star of `source_dir` again; later jobs of the session use the new tables."""
    built = build_star(read_flat(spark, source_dir), new_output(spark, source_dir, "star"))
    with _LOCK:
        for kind in ("marts", "grown"):
            _BUILT.pop(_key(spark, source_dir, kind), None)
        _BUILT[_key(spark, source_dir, "star")] = built
    return built


def grow_star(spark: SparkSession, source_dir: str, records: DataFrame) -> DataFrame:
    """Add delivery `records` to the star of `source_dir` and return the new fact rows.

    The session's grown star keeps what earlier calls added, and a record that it holds already
    is skipped. The star built from the flat table alone stays as it is.
    """
    out = new_output(spark, source_dir, "star_increment")
    with _LOCK:
        held = _memo(spark, source_dir, "grown", lambda: dict(star_of(spark, source_dir)))
        # The new records feed six dimension and fact plans: write them once.
        staged = write_table(records, os.path.join(out, "new_records"))
        grown = INC.append_delivery(held, staged, held.get("appended_records"))
        # Only new rows are written; the tables that they extend stay where they are.
        new = write_tables({**grown.new_dimension_rows, "appended_records": grown.lineage, "fact_sales": grown.new_facts}, out)
        _BUILT[_key(spark, source_dir, "grown")] = {
            name: held[name].unionByName(rows) if name in held else rows for name, rows in new.items()
        }
    return new["fact_sales"]


def grown_star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The star of `source_dir` with everything that `grow_star` has added in this session."""
    return _memo(spark, source_dir, "grown", lambda: dict(star_of(spark, source_dir)))


def publish_marts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Register rep1..rep6 of `source_dir` in the `reports` namespace."""
    marts = marts_of(spark, source_dir)
    register_marts(spark, {name: [_folder(mart)] for name, mart in marts.items()})
    return marts


def register_marts(spark: SparkSession, folders: dict[str, list[str]], database: str = REPORTS) -> None:
    """Create `database` if absent and let each name in it stand for the rows in its written folders.

    An entry is replaced in one step, so readers find either the earlier rows or the new ones.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, parts in folders.items():
        rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{part}`" for part in parts)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {rows}")


def _folder(table: DataFrame) -> str:
    """The folder that `write_table` has written `table` to."""
    return table._jdf.queryExecution().analyzed().relation().location().rootPaths().head().toString()


def star_of(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Star tables of `source_dir`, built and written on first use in this session."""
    return _memo(spark, source_dir, "star", lambda: build_star(read_flat(spark, source_dir), new_output(spark, source_dir, "star")))


def marts_of(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Marts rep1..rep6 of `source_dir`, built and written on first use in this session."""
    return _memo(spark, source_dir, "marts", lambda: build_marts(star_of(spark, source_dir), new_output(spark, source_dir, "reports")))
