"""Join documents that share most of their word n-grams.

The overlaps of all documents are the product of the sparse matrix of documents
by n-grams with its transpose. It is worked out in blocks, and only where a pair
can still reach the wanted Jaccard similarity:

1. Documents with equal sets of n-grams become one row of the matrix.
2. The n-grams are dealt by hash into column blocks, several times anew. Similar
   rows have the same least n-grams in some run of neighbouring blocks, so rows
   that agree in such a run are put into one family.
3. Within each family, overlap counts are accumulated over blocks of columns,
   and pairs below the bound that follows from their sizes are discarded.

Large families are cut into chunks of sets of like size, and each pair of chunks is a
task of its own. Chunks whose sizes are too far apart for a link never meet. Most documents
are like no other: their runs of blocks and their texts are left out before a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.components import components
from tarifflow.llm.tables import join_facts, likely_among, read, stored, whole_text

# Runs of column blocks compared for each document. Two sets of the similarity asked
# for agree in a run with probability AGREE or more, so all runs together miss a link
# with a probability below 1e-8, and with much less above that similarity.
RUNS = 48
AGREE = 0.32
# So many runs come from one dealing of a set. Smaller sets than SMALL would leave most
# blocks empty and agree by chance; they are dealt anew for every run.
RUNS_AT_ONCE = 8
SMALL = 64
CHUNK = 512
# Chunks are numbered by size class, and within it from 0.
CLASS = 1 << 40
COLUMNS = 4096
FEW = 16

M1, M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pd.Series, width: int) -> Iterator[np.ndarray]:
    """The distinct hashes, ascending, of the runs of ``width`` words in each
    text, A-Z lower-cased. A shorter text is one run; one without words is
    empty."""
    for text in texts:  # one by one: the words of a whole batch need much memory
        words = np.array(text.encode().lower().split(), object)
        if not len(words):
            yield np.empty(0, np.uint64)
            continue
        hashes, of = pd.util.hash_array(words, categorize=False), min(width, len(words))
        runs = np.full(len(words) - of + 1, of, np.uint64)
        for i in range(of):
            runs = mixed(runs + hashes[i:i + len(runs)])
        yield np.unique(runs)


def run_contents(shingles: np.ndarray, dealings: np.ndarray, runs: int, length: int) -> np.ndarray:
    """Deal a set into ``runs * length`` column blocks, once for each number in
    ``dealings`` (ascending, below 64). One number for the least elements of every
    run of ``length`` blocks that isn't empty."""
    top = dealings[:, None] << np.uint64(58)
    dealt = np.sort((mixed(shingles + dealings[:, None]) >> np.uint64(6)) | top, axis=1).ravel()
    starts = np.arange(runs * length, dtype=np.uint64) * np.uint64(2 ** 58 // (runs * length))
    at = np.searchsorted(dealt, (top + starts).ravel())
    full = np.diff(at, append=len(dealt)) > 0
    least = np.where(full, mixed(dealt[np.minimum(at, len(dealt) - 1)]), np.uint64(0))
    found = least.reshape(-1, length).sum(1, dtype=np.uint64)
    return mixed(found[full.reshape(-1, length).any(1)])


def candidate_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Numbers of which sets with a Jaccard similarity of ``percent`` or more have
    one in common. Sets that can be similar to both small and large ones have the
    keys of both."""
    length = max(1, int(log(AGREE) / log(min(percent, 99) / 100)))
    found = [shingles[:0]]
    if 0 < len(shingles) < SMALL:
        found.append(run_contents(shingles, np.arange(RUNS, dtype=np.uint64), 1, length))
    if len(shingles) * 100 >= SMALL * percent:
        dealings = np.arange(RUNS // RUNS_AT_ONCE, dtype=np.uint64)
        parts = min(len(dealings), 1 + len(shingles) // 50_000)  # long texts need much memory
        found += [run_contents(shingles, part, RUNS_AT_ONCE, length)
                  for part in np.array_split(dealings, parts)]
    return np.concatenate(found)


def signed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, node, keys)``: ``node`` is the same for equal sets
    and ``keys`` has the contents of their runs of column blocks."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sizes, nodes, keys = [], [], []
            for s in shingle_sets(rows.text, width):
                sizes.append(len(s))
                nodes.append(int(mixed(s).sum(dtype=np.uint64).astype(np.int64)))
                keys.append(candidate_keys(s, percent).view(np.int64))
            yield pd.DataFrame({"doc_id": rows.doc_id, "n_shingles": sizes, "node": nodes,
                                "keys": keys})

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(
        sign, "doc_id long, n_shingles long, node long, keys array<long>")


def families(rows: DataFrame) -> DataFrame:
    """``(node, component)``: nodes that agree in a run of column blocks, directly
    or through others, have the same component; nodes alone are left out."""
    blocks = rows.select("node", F.explode("keys").alias("key"))
    shared = blocks.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("_most"))
    shared = stored(shared.where("b < _most").drop("_most"), "shared-keys")
    return components(likely_among(blocks, shared, "key").join(shared, "key")
                      .select(F.col("node").alias("a"), "b"))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left has in common with each on the
    right: the product of their incidence matrices, over blocks of columns."""
    sets = [*left, *right]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    n = np.zeros(len(left) * len(right), np.int64)
    # Columns with few entries: count the pairs of entries.
    few = (count[column] > 1) & (count[column] <= FEW)
    order = np.argsort(column[few], kind="stable")
    r, c = row[few][order], column[few][order]
    for apart in range(1, FEW):
        a, b = r[:-apart], r[apart:]
        hit = (c[:-apart] == c[apart:]) & (a < len(left)) & (b >= len(left))
        if not len(a) or not (c[:-apart] == c[apart:]).any():
            break
        n += np.bincount(a[hit] * len(right) + b[hit] - len(left), minlength=len(n))
    n = n.reshape(len(left), len(right))
    # The others: multiply dense blocks of columns.
    many = np.flatnonzero(count > FEW)
    place = np.full(len(values), -1)
    place[many] = np.arange(len(many))
    dense = place[column] >= 0
    r, c = row[dense], place[column[dense]]
    for start in range(0, len(many), COLUMNS):
        block = np.zeros((len(sets), COLUMNS), np.float32)
        here = (c >= start) & (c < start + COLUMNS)
        block[r[here], c[here] - start] = 1
        n += (block[:len(left)] @ block[len(left):].T).astype(np.int64)
    return n


def linked(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """``(node, least, n_links)`` for the linked rows of one task. It has one
    chunk of a family, or two, and then looks only at pairs across them.
    ``least`` is the least node in reach, ``n_links`` counts documents."""
    rows = rows.sort_values("node", ignore_index=True)
    one = rows.chunk == rows.chunk.min()
    left = np.flatnonzero(one)
    right = left if one.all() else np.flatnonzero(~one)
    sets = [np.frombuffer(s, np.uint64) for s in rows.shingles]
    size, copies, node = (rows[c].to_numpy() for c in ("n_shingles", "copies", "node"))
    both = overlaps([sets[i] for i in left], [sets[i] for i in right])
    near = (100 + percent) * both >= percent * (size[left][:, None] + size[right])
    if one.all():
        np.fill_diagonal(near, False)
    links = np.zeros(len(rows), np.int64)
    links[left] += near @ copies[right]
    if not one.all():
        links[right] += near.T @ copies[left]
    least, before = np.arange(len(rows)), None
    while before is None or (before != least).any():
        before = least.copy()
        least[left] = np.minimum(least[left], np.where(near, least[right], len(rows)).min(1))
        least[right] = np.minimum(least[right], np.where(near.T, least[left], len(rows)).min(1))
    found = links > 0
    return pd.DataFrame({"node": node[found], "least": node[least[found]], "n_links": links[found]})


def with_chunks(members: DataFrame, percent: int) -> DataFrame:
    """Add the ``chunk`` of each member of a family and ``others``, the chunks that it
    has to meet, its own included.

    Sizes fall into classes, each as wide as the sizes of two linked sets can differ,
    so links lead to the same class or to a neighbouring one.
    """
    width = -log(min(percent, 99) / 100) * (1 + 1e-9)
    sized = members.withColumn("class", F.floor(F.log("n_shingles") / width))
    classes = sized.groupBy("component", "class").agg(F.count("*").alias("n"))
    families = classes.groupBy("component").agg(F.sum("n").alias("n"), F.map_from_entries(
        F.collect_list(F.struct("class", F.ceil(F.col("n") / CHUNK)))).alias("chunks"))

    def of(size_class):
        n = F.try_element_at("chunks", size_class)
        numbers = F.transform(F.sequence(F.lit(0), n - 1), lambda i: size_class * CLASS + i)
        return F.when(n.isNotNull(), numbers).otherwise(F.array().cast("array<long>"))

    own = F.col("class")
    number = F.pmod(F.xxhash64("node"), F.try_element_at("chunks", own))
    return join_facts(sized, families, "component", members.count()).withColumns({
        "chunk": own * CLASS + number, "others": F.concat(of(own - 1), of(own), of(own + 1)),
    }).drop("class", "chunks")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for every document.

    Two documents are linked if their sets of distinct ``width``-word runs have
    a Jaccard similarity of ``percent`` per cent or more. ``component_id`` is the
    least ``doc_id`` that links lead to, the own included; ``n_links`` counts the
    linked documents, copies too. Null and blank texts have an empty set and no
    link. ``doc_id`` must not repeat.
    """
    rows = stored(signed(docs, width, percent), "shingle-keys")
    full = rows.where("n_shingles > 0")
    nodes = full.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"),
                                     F.first("n_shingles").alias("n_shingles"))
    members = stored(nodes.join(families(full), "node"), "family-members")
    members = stored(with_chunks(members, percent), "family-chunks")

    def add_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in batches:
            found["shingles"] = [s.tobytes() for s in shingle_sets(found.text, width)]
            yield found.drop(columns="text")

    columns = ("component long, node long, copies long, n_shingles long, chunk long, others array<long>")
    texts = docs.select(F.col("doc_id").alias("first"), whole_text().alias("text"))
    texts = stored(likely_among(texts, members, "first"), "likely-texts")
    sets = (texts.join(members, "first").select(*(c.split()[0] for c in columns.split(", ")), "text")
            .mapInPandas(add_shingles, f"{columns}, shingles binary"))
    paired = sets.withColumn("other", F.explode("others")).drop("others")
    found = stored(paired.groupBy("component", F.least("chunk", "other").alias("_i"),
                                  F.greatest("chunk", "other").alias("_j"))
                   .applyInPandas(lambda rows: linked(rows, percent),
                                  "node long, least long, n_links long"), "links")
    joined = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    groups = (nodes.join(joined, "node", "left")
              .withColumn("component", F.coalesce("component", "node"))
              .join(found.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left"))
    groups = stored(groups, "groups")
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"),
                                            F.count("*").alias("n"))
    groups = join_facts(groups, least, "component", rows.count()).select(
        "node", "component_id",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("copies").alias("n"))
    result = join_facts(full.drop("keys"), stored(groups, "group-of-node"), "node", rows.count()).select(
        "doc_id", "n_shingles", "component_id", "n_links")
    return result.unionByName(rows.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"),
        F.lit(0).cast("long").alias("n_links")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word runs."""
    return similar_documents(read(spark, root, "documents"), width=3, percent=90)
