"""Even splits of a database table, for parallel reads over skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

# Cells counted for each split at first, and how much narrower (as a power of two)
# the cells are into which too full ones are cut.
CELLS = 16
NARROWER = 6

Ranges = list[tuple[int, int]]


def even_cuts(count: Callable[[Ranges, int], Ranges], low: int, high: int, parts: int) -> list[int]:
    """Up to ``parts - 1`` values that cut ``low`` to ``high`` so that about equally
    many rows lie between them.

    ``count(ranges, width)`` gives ``(start, rows)`` of the filled cells of ``width``
    values, laid out from ``low`` on, within ``ranges`` (ends exclusive). Only cells with over
    a quarter of a split are looked at more closely, so a few counts do for any spread
    of values. Rows with the same value stay together.
    """
    step = ((high - low) // (CELLS * parts)).bit_length()
    todo, cells, total = [(low, high + 1)], [], 0
    while todo:
        found = count(todo, 1 << step)
        total = total or sum(rows for _, rows in found)
        full = [(start, start + (1 << step)) for start, rows in found
                if step and 4 * parts * rows > total]
        closer = {start for start, _ in full}
        cells += [cell for cell in found if cell[0] not in closer]
        todo, step = full, max(0, step - NARROWER)
    cuts, before = [], 0
    for start, rows in sorted(cells):
        # A cell belongs to the split in which its middle row lies.
        if before and (2 * before + rows) * parts >= 2 * total * (len(cuts) + 1):
            cuts.append(start)
        before += rows
    return cuts[:parts - 1]


def split_conditions(spark: SparkSession, url: str, table: str, column: str, parts: int,
                     properties: Mapping[str, str] | None = None) -> list[str]:
    """SQL conditions that deal the rows of a database table to ``parts`` reads of about
    equal size by a whole-number ``column``. Every row meets exactly one of them, also one
    that arrives later or has no value there. The database does the counting."""
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    name = dialect.quoteIdentifier(column)

    def ask(query: str) -> list:
        return (spark.read.format("jdbc").options(**(properties or {})).option("url", url)
                .option("query", query).load().collect())

    low, high = ask(f"SELECT MIN({name}) AS low_id, MAX({name}) AS high_id FROM {table}")[0]
    if low is None:
        return ["1 = 1"]
    low, high = int(low), int(high)

    def count(ranges: Ranges, width: int) -> Ranges:
        within = " OR ".join(f"({name} >= {a} AND {name} < {b})" for a, b in ranges)
        cell = f"FLOOR((CAST({name} AS DECIMAL(19)) - ({low})) / {width})"
        rows = ask(f"SELECT cell, COUNT(*) AS n FROM (SELECT {cell} AS cell FROM {table} "
                   f"WHERE {within}) counted GROUP BY cell")
        return [(low + int(at) * width, int(n)) for at, n in rows]

    cuts = even_cuts(count, low, high, parts)
    if not cuts:
        return ["1 = 1"]
    between = [f"({name} >= {a} AND {name} < {b})" for a, b in zip(cuts, cuts[1:])]
    return [f"({name} < {cuts[0]} OR {name} IS NULL)", *between, f"({name} >= {cuts[-1]})"]
