"""Moving tables between Spark and external relational or analytical databases over JDBC.

`extract_table` reads a table in parallel slices of a numeric column and lands it as
Parquet; `publish_tables` replaces tables in a target database and reads their counts back.
Connection details (url, user, password, driver) come in as plain JDBC properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def slice_predicates(column: str, low: int, high: int, slices: int) -> list[str]:
    """WHERE clauses that split `column` into `slices` ranges covering [low, high], plus its nulls.

    Ranges are half-open except the last, so every non-null value falls in exactly one
    slice; the extra `IS NULL` slice keeps rows whose slicing column is null.
    """
    slices = max(1, min(slices, high - low + 1))
    step = (high - low + 1) / slices
    bounds = [low + int(round(i * step)) for i in range(slices)] + [high + 1]
    preds = [f"{column} >= {bounds[i]} AND {column} < {bounds[i + 1]}" for i in range(slices)]
    preds.append(f"{column} IS NULL")
    return preds


def column_bounds(spark: SparkSession, url: str, table: str, column: str, props: dict[str, str]) -> tuple[int, int] | None:
    """(min, max) of `column`, computed by the database; None for a table without values."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=props).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def extract_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    props: dict[str, str],
    slices: int,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read `table` as one Spark partition per slice of `column` (see `slice_predicates`).

    With `schema`, columns are cast to it and put in its order, so the landed copy has the
    flat layout's types whatever the database reports.
    """
    bounds = column_bounds(spark, url, table, column, props)
    preds = slice_predicates(column, *bounds, slices) if bounds else ["1 = 1"]
    df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    if schema is not None:
        by_lower = {c.lower(): c for c in df.columns}
        df = df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def land_table(df: DataFrame, path: str) -> DataFrame:
    """Write the extracted rows as a Parquet table and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(
    df: DataFrame,
    url: str,
    name: str,
    props: dict[str, str],
    mode: str = "overwrite",
    create_table_options: str | None = None,
    batch_size: int = 10000,
) -> None:
    """Write `df` to table `name` over JDBC, one connection per partition, in batched inserts.

    `overwrite` drops and re-creates the table (`truncate` off), passing `create_table_options`
    through unchanged (for example an engine clause); `append` adds rows to an existing table.
    """
    writer = (
        df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", name).option("batchsize", batch_size)
    )
    if mode == "overwrite":
        writer = writer.option("truncate", "false")
        if create_table_options:
            writer = writer.option("createTableOptions", create_table_options)
    for key, value in props.items():
        writer = writer.option(key, value)
    writer.save()


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    url: str,
    props: dict[str, str],
    create_table_options: str | None = None,
) -> DataFrame:
    """Replace each named table in the target database and compare its row count read back.

    Returns one row per table: mart_name, written_rows, read_back_rows, matches.
    """
    rows = []
    for name, df in tables.items():
        write_table(df, url, name, props, "overwrite", create_table_options)
        written = df.count()
        back = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {name}) c", properties=props).first()["n"]
        rows.append((name, int(written), int(back), int(written) == int(back)))
    schema = "mart_name string, written_rows bigint, read_back_rows bigint, matches boolean"
    return spark.createDataFrame(rows, schema)
