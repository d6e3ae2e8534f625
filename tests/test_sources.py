"""Readers check declared schemas; lake copies round-trip exactly; CSV and
JDBC readers give the same rows as Parquet."""

from __future__ import annotations

import bisect
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarifflow.sources import lake
from tarifflow.sources.schemas import SOURCE_SCHEMAS
from tarifflow.sources.splits import even_cuts
from tarifflow.sources.tables import SchemaMismatch, read_jdbc_table, read_table

from helpers import rows_of


@pytest.mark.parametrize("name", sorted(SOURCE_SCHEMAS))
def test_lake_copy_round_trips(spark, data_dir, work_dir, name):
    src = read_table(spark, name, f"{data_dir}/odd/{name}.parquet")
    n = lake.copy_table(src, name, f"{work_dir}/{name}")
    back = lake.read_copy(spark, name, f"{work_dir}/{name}")
    assert back.schema == src.schema
    assert n == src.count()
    assert rows_of(back.toPandas()) == rows_of(src.toPandas())
    # Restarting the copy replaces it: no doubled rows.
    lake.copy_table(src, name, f"{work_dir}/{name}")
    assert lake.read_copy(spark, name, f"{work_dir}/{name}").count() == n


def test_wrong_type_stops_the_read(spark, work_dir):
    # Made-up table whose versao column has the wrong type.
    bad = spark.createDataFrame([(1, 1, "x")], "idComentario bigint, idagente int, versao string")
    bad.write.parquet(f"{work_dir}/bad")
    with pytest.raises(SchemaMismatch):
        read_table(spark, "upload_log", f"{work_dir}/bad")


def test_csv_reader_uses_declared_schema(spark, data_dir, work_dir):
    src = read_table(spark, "petitions", f"{data_dir}/odd/petitions.parquet")
    src.write.option("header", "true").csv(f"{work_dir}/petitions_csv")
    back = read_table(spark, "petitions", f"{work_dir}/petitions_csv", fmt="csv")
    assert back.schema == src.schema
    assert back.count() == src.count()


def test_jdbc_reader_partitions_the_scan(spark, data_dir, work_dir):
    # Embedded Derby database that only this process sees; no server.
    url = f"jdbc:derby:memory:tarifflow{abs(hash(work_dir))};create=true"
    src = read_table(spark, "tariff_events", f"{data_dir}/sf0.001/tariff_events.parquet")
    try:
        src.write.format("jdbc").option("url", url).option("dbtable", "EVENTS").save()
    except Exception as exc:
        pytest.skip(f"no embedded JDBC driver available: {exc}")
    raw = (spark.read.format("jdbc").option("url", url).option("dbtable", "EVENTS").load())
    # Derby upper-cases nothing here because Spark quotes the names.
    assert set(raw.columns) == set(src.columns)
    back = read_jdbc_table(spark, "tariff_events", url, "EVENTS",
                           partition_column="Empresa", lower_bound=0, upper_bound=100,
                           num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert rows_of(back.toPandas()) == rows_of(src.toPandas())
    assert back.where(F.col("Empresa") > 10).count() == src.where(F.col("Empresa") > 10).count()


def test_cuts_are_even_for_any_spread():
    rng = random.Random(5)
    spreads = [[rng.randrange(10**6) for _ in range(5_000)],
               [int(rng.paretovariate(0.3)) % 2**62 - 2**61 for _ in range(5_000)],
               [-7] * 300 + list(range(600)), [4], [0, 2**40]]
    for values in spreads:
        low = min(values)

        def count(ranges, width):
            inside = [v for v in values if any(a <= v < b for a, b in ranges)]
            return list(Counter(low + (v - low) // width * width for v in inside).items())

        cuts = even_cuts(count, low, max(values), 8)
        assert cuts == sorted(set(cuts)) and len(cuts) < 8
        sizes = Counter(bisect.bisect_right(cuts, v) for v in values)
        most_common = Counter(values).most_common(1)[0][1]
        assert max(sizes.values()) <= 1.5 * len(values) / 8 + most_common


def test_jdbc_reader_splits_skewed_keys_evenly(spark, work_dir):
    # Embedded Derby database that only this process sees; no server.
    url = f"jdbc:derby:memory:skewed{abs(hash(work_dir))};create=true"
    # Made-up petitions: most agents have small ids, a few have very large ones.
    ids = [None] * 5 + [i % 400 for i in range(4_000)] + [2_000_000_000 - i for i in range(40)]
    schema = SOURCE_SCHEMAS["petitions"]
    agent = next(f.name for f in schema.fields if f.dataType.simpleString() == "int")
    rows = spark.createDataFrame([(i,) for i in ids], "i int").select(
        *[(F.col("i") if f.name == agent else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in schema.fields])
    properties = {"preferTimestampNTZ": "true"}
    for table, stored in (("PETITIONS", rows), ("NO_PETITIONS", rows.limit(0))):
        stored.write.format("jdbc").option("url", url).option("dbtable", table).save()
    back = read_jdbc_table(spark, "petitions", url, "PETITIONS", properties, agent, num_partitions=4)
    assert rows_of(back.toPandas()) == rows_of(rows.toPandas())
    sizes = [r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.3 * len(ids) / 4
    assert read_jdbc_table(spark, "petitions", url, "NO_PETITIONS", properties, agent).count() == 0
    with pytest.raises(ValueError, match="bounds"):
        read_jdbc_table(spark, "petitions", url, "PETITIONS", properties, agent, lower_bound=1)


def test_jdbc_reader_maps_column_names(spark, data_dir, work_dir):
    # Embedded Derby database that only this process sees; no server.
    url = f"jdbc:derby:memory:names{abs(hash(work_dir))};create=true"
    src = read_table(spark, "applied_tariffs", f"{data_dir}/sf0.001/applied_tariffs.parquet")
    try:
        (src.withColumnRenamed("BaseTarifaria", "BaseTarifária")
         .write.format("jdbc").option("url", url).option("dbtable", "TARIFFS").save())
    except Exception as exc:
        pytest.skip(f"no embedded JDBC driver available: {exc}")
    back = read_jdbc_table(spark, "applied_tariffs", url, "TARIFFS", num_partitions=1,
                           names={"BaseTarifária": "BaseTarifaria"})
    assert rows_of(back.toPandas()) == rows_of(src.toPandas())
    with pytest.raises(ValueError, match="partition_column"):
        read_jdbc_table(spark, "applied_tariffs", url, "TARIFFS")


def test_company_facts_over_jdbc_pushes_the_period(spark, data_dir, work_dir):
    # Embedded Derby database that only this process sees; no server.
    from tarifflow.plans import extracts as X
    from tarifflow.sources.requests import plan_requests

    root = f"{data_dir}/sf0.001"
    url = f"jdbc:derby:memory:facts{abs(hash(work_dir))};create=true"
    facts = read_table(spark, "tariff_facts", f"{root}/tariff_facts.parquet")
    try:
        facts.write.format("jdbc").option("url", url).option("dbtable", "FACTS").save()
    except Exception as exc:
        pytest.skip(f"no embedded JDBC driver available: {exc}")
    over_jdbc = read_jdbc_table(spark, "tariff_facts", url, "FACTS",
                                properties={"preferTimestampNTZ": "true"},
                                partition_column="IdAgente", lower_bound=0,
                                upper_bound=20000, num_partitions=4)
    # Same columns and types; JDBC adds its own column metadata.
    assert over_jdbc.schema.simpleString() == facts.schema.simpleString()
    scope = plan_requests(read_table(spark, "review_requests",
                                     f"{root}/review_requests.parquet"))
    got = X.company_facts(over_jdbc, scope)
    assert rows_of(got.toPandas()) == rows_of(X.company_facts(facts, scope).toPandas())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters:" in plan and "dataRevrea" in plan.split("PushedFilters:", 1)[1]
