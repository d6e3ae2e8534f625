"""Copy the source tables into the lake, partitioned by year.

Each copy keeps every row (repeats, nulls, blanks, spellings) and the
declared columns and types. Tables keyed by a date get a partition column
``part_year`` (the date's year); tables keyed by a year are partitioned by
that year column itself. Reading a copy back through :func:`read_copy` gives
the source again.

Rows are rebalanced by year before they are written: small years are merged into
few files, large ones are split over several tasks. ``max_records_per_file``
bounds the size of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarifflow.sources.schemas import SCHEMAS, YEAR_SOURCE
from tarifflow.sources.tables import PART_YEAR, conform


def partition_column(name: str) -> str:
    col, kind = YEAR_SOURCE[name]
    return PART_YEAR if kind == "date" else col


def copy_table(df: DataFrame, name: str, out: str, fmt: str = "parquet",
               max_records_per_file: int = 5_000_000) -> int:
    """Write one conformed source table to ``out`` partitioned by year, replacing
    any earlier copy, and return the number of rows, counted as they pass."""
    df = conform(df, name)
    col, kind = YEAR_SOURCE[name]
    part = partition_column(name)
    if kind == "date":
        df = df.drop(PART_YEAR).withColumn(PART_YEAR, F.year(col))
    passed = Observation()
    (df.hint("rebalance", F.col(part)).observe(passed, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("maxRecordsPerFile", str(max_records_per_file))
     .partitionBy(part).format(fmt).save(out))
    return passed.get["rows"]


def read_copy(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
              keep_partition_column: bool = False) -> DataFrame:
    """Read a lake copy back with the declared schema and column order, the
    source again. With ``keep_partition_column`` a date-keyed table keeps
    ``part_year``, which the extracts filter on to prune whole years."""
    declared = SCHEMAS[name]
    col, kind = YEAR_SOURCE[name]
    df = spark.read.format(fmt).load(path)
    if kind == "date":
        if not keep_partition_column:
            df = df.drop(PART_YEAR)
    else:
        df = df.withColumn(col, F.col(col).cast(declared[col].dataType))
    return conform(df, name)


def read_lake(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The six source tables from a lake folder written by
    :func:`snapshot_tables`, with their year partition columns kept."""
    return {name: read_copy(spark, name, f"{root}/{name}", fmt, keep_partition_column=True)
            for name in YEAR_SOURCE}


def snapshot_tables(spark: SparkSession, sources: dict[str, DataFrame], out: str,
                    fmt: str = "parquet") -> DataFrame:
    """Copy each source table to ``{out}/{name}``; one row per table with the
    number of rows copied."""
    counts = [(name, copy_table(df, name, f"{out}/{name}", fmt))
              for name, df in sources.items()]
    return spark.createDataFrame(counts, "table string, rows bigint")


# Number of rows per source table, as SQL over the tables.
SNAPSHOT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS \"table\", count(*) AS rows FROM {n}"
    for n in ("tariff_facts", "upload_log", "tariff_events", "applied_tariffs",
              "petitions", "network_tariffs"))
