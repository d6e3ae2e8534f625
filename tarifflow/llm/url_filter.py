"""Allow or block web addresses: listed rules first, a trained classifier for
the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path. It is trained from a small table of labelled addresses, so it knows
the vocabulary of unwanted sites (gambling, adult, pills, trackers, spam) and
also meets it inside host names that no list has.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.tables import read, stored


class Model(NamedTuple):
    """The weight of each hashed piece of an address, and what all start from."""
    weights: tuple[float, ...]
    bias: float

    def probability(self) -> Column:
        """How likely the address with the pieces in ``grams`` is unwanted."""
        weights = F.split(F.lit(" ".join(map(repr, self.weights))), " ").cast("array<double>")
        total = F.aggregate(_buckets(len(self.weights)), F.lit(self.bias),
                            lambda total, bucket: total + F.get(weights, bucket))
        return 1 / (1 + F.exp(-total))


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Invented addresses on reserved domains: words of unwanted sites...
UNWANTED_HOSTS = (
    "casino", "casino-bonus", "win-casino", "online-slots", "poker-room", "big-win",
    "free-bets", "sports-bets", "betting-tips", "jackpot-win", "lucky-roulette",
    "adult", "adult-cams", "x-videos", "adult-x", "xxx-tube", "porn-clips", "sex-chat",
    "cheap-pills", "pills-online", "cheap-viagra", "cialis-shop", "diet-pills",
    "spam", "spam-links", "link-farm", "spam-farm", "seo-spam", "click-farm",
    "ads", "ads-server", "ads-track", "ad-tracker", "track-clicks", "popup-ads",
    "payday-loans", "cheap-loans", "replica-watches", "free-warez", "crack-serial",
)
# ... and of ordinary ones.
ORDINARY_HOSTS = (
    "news", "daily-news", "weather", "city-library", "university", "physics-lab",
    "museum", "art-history", "cooking", "bread-recipes", "gardening", "travel-notes",
    "mountain-hikes", "health", "hospital", "law-review", "parliament", "statistics",
    "energy", "tariffs", "railway", "timetable", "football", "chess-club", "music",
    "concerts", "theatre", "books", "poetry", "translation", "grammar", "history",
    "astronomy", "chemistry", "mathematics", "programming", "open-source", "docs",
    "forum", "photography",
)
PREFIXES = ("", "www.", "m.", "blog.")
DOMAINS = ("example.com", "example.net", "example.org")
PATHS = ("/en/12", "/de/731/", "/fr/58.html", "/es/904", "/", "")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``(url, label)``: one address for each listed host, label 1 if unwanted.
    Both kinds get the same prefixes, domains and paths in turn."""
    rows = [(f"https://{PREFIXES[i % 4]}{name}.{DOMAINS[i % 3]}{PATHS[i % 6]}", label)
            for label, names in ((1.0, UNWANTED_HOSTS), (0.0, ORDINARY_HOSTS))
            for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "url string, label double")


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, A-Z lower-cased) and ``path`` (from there up to ``?``, ``#`` or the
    end). Both are empty for a null address or one without ``://``."""
    rest = F.coalesce(F.try_element_at(F.split(F.col(url), "://", 2), F.lit(2)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return df.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, written host and path
    together, and its verdict; null where none fits. The rules become one
    expression, so there should be hundreds of them at most."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) \
            & F.col("path").startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def _grams(column: str, mark: str, n: int) -> Column:
    """All ``n``-character pieces of a column between two end marks."""
    chars = F.split(F.concat(F.lit("^" * (n - 1)), F.col(column), F.lit("$")), "")
    starts = F.sequence(F.lit(1), F.size(chars) - F.lit(n - 1))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.array_join(F.slice(chars, i, n), "")))


def with_grams(df: DataFrame) -> DataFrame:
    """Add ``grams``: the 3- and 4-character pieces of host and path."""
    return df.withColumn("grams", F.concat(
        _grams("host", "h", 3), _grams("host", "h", 4), _grams("path", "p", 3)))


def _buckets(features: int) -> Column:
    return F.array_distinct(F.transform("grams", lambda g: F.pmod(F.xxhash64(g), F.lit(features)).cast("int")))


def train(labelled: DataFrame, features: int = 1 << 13) -> Model:
    """Fit the classifier to ``(url, label)`` rows, label 1 for unwanted."""
    # Stored, or the pieces would be cut anew for every weight.
    met = stored(with_grams(with_host_and_path(labelled)).select(
        "label", _buckets(features).alias("met")).coalesce(1), "labelled-addresses")
    each = F.transform(F.sequence(F.lit(0), F.lit(features - 1)),
                       lambda i: F.array_contains("met", i).cast("double"))
    rows = met.select("label", array_to_vector(each).alias("features"))
    fitted = LogisticRegression(regParam=0.01, maxIter=50).fit(rows)
    return Model(tuple(fitted.coefficients.toArray().tolist()), fitted.intercept)


def judge(urls: DataFrame, model: Model, rules: Sequence[Rule] = RULES,
          url: str = "url", threshold: float = 0.9) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``unwanted`` (probability by the
    classifier) and ``verdict`` (``allow`` or ``block``) to every row.

    The longest fitting rule decides; without one, an address is blocked if
    the classifier gives it ``threshold`` or more, which is high because
    blocking a good site costs more than letting a bad one through. Null and malformed
    addresses have an empty host and path and get a verdict like any other.
    Columns of those names in the input are replaced.
    """
    inner = urls.select(F.struct("*").alias("row"), F.col(url).alias("url"))
    scored = with_grams(with_host_and_path(inner)).withColumn("unwanted", model.probability())
    text, verdict = matching_rule(rules)
    unwanted = F.col("unwanted")
    by_model = F.when(unwanted >= threshold, "block").otherwise("allow")
    added = {"host": F.col("host"), "path": F.col("path"), "rule": text,
             "unwanted": unwanted, "verdict": F.coalesce(verdict, by_model)}
    kept = [F.col("row")[c].alias(c) for c in urls.columns if c not in added]
    return scored.select(*kept, *(c.alias(name) for name, c in added.items()))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every address of the ``pages`` table."""
    pages = read(spark, root, "pages").select("page_id", "url")
    return judge(pages, train(labelled_urls(spark))).select(
        "page_id", "host", "path", "rule", "verdict", "unwanted")
