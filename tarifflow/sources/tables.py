"""Read the source tables with declared schemas.

Every reader checks the stored columns against the declared schema and stops on
a missing column or a type mismatch, then selects the declared columns in
declared order. Selecting is lazy, so Catalyst still prunes unused columns and
pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarifflow.sources.schemas import SCHEMAS, SOURCE_SCHEMAS
from tarifflow.sources.splits import split_conditions


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present
    with its declared type (extra stored columns are allowed)."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name!r}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


# Partition column of lake copies of date-keyed tables (the date's year).
PART_YEAR = "part_year"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` against the declared schema of ``name`` and select the
    declared columns in order. A lake copy's year partition column is kept
    after them, so filters on it prune whole partitions."""
    declared = SCHEMAS[name]
    check_schema(df.schema, declared, name)
    cols = [df[f.name] for f in declared.fields]
    if PART_YEAR in df.columns:
        cols.append(df[PART_YEAR])
    return df.select(*cols)


# Written and read with these, a text file gives back every text as it was: outer
# blanks, quotes, line breaks, and empty text apart from null, which is written as
# \N as database exports do.
CSV_OPTIONS = {
    "header": "true", "nullValue": "\\N", "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one table from files.

    Parquet and ORC carry their own schema, which is checked. Text formats
    (CSV, JSON) are read with the declared schema, never inferred.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in ("csv", "json"):
        reader = reader.schema(SCHEMAS[name])
        if fmt == "csv":
            reader = reader.option("header", "true").option("mode", "FAILFAST")
    return conform(reader.load(path), name)


def read_jdbc_table(spark: SparkSession, name: str, url: str, table: str,
                    properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None,
                    lower_bound: int | None = None,
                    upper_bound: int | None = None,
                    num_partitions: int | None = None,
                    names: Mapping[str, str] | None = None) -> DataFrame:
    """Read one table from an operational database over JDBC.

    Give a whole-number ``partition_column`` to read in parallel. The database then counts
    how its values are spread, and the ``num_partitions`` reads (8 if not given) get about
    equally many rows. With ``lower_bound`` and ``upper_bound``, the values between
    them are cut into equal ranges instead, without counting. A small table
    can come through one connection, if asked for with ``num_partitions=1``.
    ``names`` gives the declared name of each column that the database calls
    otherwise, as ``{"BaseTarifária": "BaseTarifaria"}``. Connection details come
    from the caller.
    """
    if partition_column is None and num_partitions != 1:
        raise ValueError("name a partition_column, or read through one "
                         "connection with num_partitions=1")
    if (lower_bound is None) != (upper_bound is None):
        raise ValueError("give both bounds or none")
    properties = dict(properties or {})
    parts = num_partitions or 8
    if partition_column is None or parts == 1:
        rows = spark.read.jdbc(url, table, properties=properties)
    elif lower_bound is None:
        rows = spark.read.jdbc(url, table, properties=properties, predicates=split_conditions(
            spark, url, table, partition_column, parts, properties))
    else:
        rows = spark.read.jdbc(url, table, partition_column, lower_bound, upper_bound, parts,
                               properties=properties)
    return conform(rows.withColumnsRenamed(dict(names or {})), name)


def table_path(root: str, name: str, layout: str = "{root}/{name}.parquet") -> str:
    return layout.format(root=root.rstrip("/"), name=name)


def read_sources(spark: SparkSession, root: str,
                 layout: str = "{root}/{name}.parquet", fmt: str = "parquet",
                 names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Read the six source tables (and the cover sheets) below ``root``.

    ``layout`` places each table: ``{root}/{name}.parquet`` for exported files,
    ``{root}/{name}`` for a partitioned lake copy.
    """
    wanted = names or tuple(SOURCE_SCHEMAS) + ("review_requests",)
    return {n: read_table(spark, n, table_path(root, n, layout), fmt) for n in wanted}
