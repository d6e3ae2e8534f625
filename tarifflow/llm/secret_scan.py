"""Find credentials in every version of every text, scanning each text once.

Texts are addressed by the hash of their content. A ledger remembers which
texts have been scanned under which version of the rules, with what was found,
so a run scans only the pairs that are new, however many documents, copies or
later versions carry the same text. Findings are then joined back to every
document that has it.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.tables import join_facts, read, stored, whole_text
from tarifflow.session import new_work_dir

RULES_VERSION = 2

# A private key with its body: all up to the END line or, if that is missing, the
# header fields and lines of base64 that follow. Line ends can be escaped, and
# lines can be quoted or commented out.
KEY_LINE = r"-----{} [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
BETWEEN = r"""(?:[\s"'>#*|,;+]|\\+[nrt])*+"""
LINE_END = r"""(?=[ \t"',;]*+(?:[\r\n\\]|\Z))"""
PRIVATE_KEY = re.compile(
    KEY_LINE.format("BEGIN")
    + r"(?:(?:[^-]++|-(?!----))*+" + KEY_LINE.format("END")
    + rf"|(?:{BETWEEN}[A-Za-z-]++: [^\r\n\\]*+)*+(?:{BETWEEN}[A-Za-z0-9+/]{{24,}}+={{0,2}}+)++"
    + rf"(?:{BETWEEN}[A-Za-z0-9+/]++(?:={{1,2}}|{LINE_END}))?)?")

# Each kind: a pattern, the group that holds the secret, and its least length.
RULES = {
    "assign": (re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
    "private_key": (PRIVATE_KEY, 0, 0),
    "web_token": (re.compile(r"eyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,}", re.ASCII), 0, 0),
    "code_host": (re.compile(r"\bgh[opsu]_[A-Za-z0-9]{36}\b", re.ASCII), 0, 0),
}
HEX_CANDIDATE = re.compile(r"[0-9a-f]{24,}")
SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules int, spans {SPANS}"


def spans_in(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then in the order of
    ``RULES``; positions count characters, the end is exclusive. Matches of a
    kind do not overlap; those with too short a secret are left out."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        # Runs of hex digits are everywhere in prose; the long ones are the
        # same whether short ones are matched first or not.
        pattern = HEX_CANDIDATE if kind == "hex" else pattern
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text)
                  if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan(text: Column) -> Column:
    """The secrets in a text, as an array of ``(kind, start, end)``."""
    return F.pandas_udf(_scan, SPANS)(text)


def _scan(texts: pd.Series) -> pd.Series:
    return texts.map(spans_in)


def content_address(text: Column) -> Column:
    return F.sha2(text, 256)


def _seen(spark: SparkSession, ledger: str, rules: int) -> DataFrame:
    """The ledger's entries for a version of the rules; none if it is new."""
    try:
        entries = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        entries = spark.createDataFrame([], LEDGER)
    return entries.where(F.col("rules") == rules)


def _addressed(docs: DataFrame, text: str) -> DataFrame:
    """``(doc_id, text, blob)`` of all texts that aren't null or empty."""
    return docs.where(F.length(text) > 0).select(
        "doc_id", F.col(text).alias("text"), content_address(F.col(text)).alias("blob"))


def _copies(addressed: DataFrame) -> DataFrame:
    """Every distinct text by its address: the least document that has it and the
    number ``n`` of documents."""
    return stored(addressed.groupBy("blob").agg(F.min("doc_id").alias("first"),
                                                F.count("*").alias("n")), "text-addresses")


def _update(addressed: DataFrame, copies: DataFrame, ledger: str, rules: int) -> DataFrame:
    spark = addressed.sparkSession
    new = copies.join(_seen(spark, ledger, rules).select("blob"), "blob", "left_anti").select(
        F.col("blob").alias("new"), "first")
    one_each = addressed.join(
        new, F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("blob") == F.col("new")))
    (one_each.select("blob", F.lit(rules).alias("rules"), scan("text").alias("spans"))
     .write.mode("append").parquet(ledger))
    return _seen(spark, ledger, rules).dropDuplicates(["blob"])


def update_ledger(docs: DataFrame, ledger: str, text: str = "text",
                  rules: int = RULES_VERSION) -> DataFrame:
    """Scan the texts that the ledger in folder ``ledger`` does not have under
    this version of the rules, append them to it, and return its entries
    ``(blob, rules, spans)`` for that version. Null and empty texts have no entry.

    A run that stops before its end appends nothing, so it can be repeated. Of the
    copies of a text, only one is moved and scanned.
    """
    addressed = _addressed(docs, text)
    return _update(addressed, _copies(addressed), ledger, rules)


def document_findings(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """``(doc_id, blob, secrets)`` of the documents that have secrets, after the
    ledger has been brought up to date. Equal rows are there once."""
    addressed = _addressed(docs, text)
    copies = _copies(addressed)
    entries = _update(addressed, copies, ledger, RULES_VERSION).where(F.size("spans") > 0)
    facts = copies.join(entries, "blob").select("blob", "n", F.col("spans").alias("secrets"))
    total = copies.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return join_facts(addressed.select("doc_id", "blob"), facts, "blob", total).dropDuplicates(
        ["doc_id", "blob"])


def _rows_with_secrets(docs: DataFrame, ledger: str, text: str) -> DataFrame:
    """``(row, secrets)``: every input row as a struct, with what was found in it."""
    found = document_findings(docs, ledger, text).select(F.struct("*").alias("found"))
    rows = docs.select(F.struct("*").alias("row"), content_address(F.col(text)).alias("address"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("found.doc_id"))
            & (F.col("address") == F.col("found.blob")))
    return rows.join(found, same, "left").select(
        "row", F.coalesce("found.secrets", F.array().cast(SPANS)).alias("secrets"))


def with_secrets(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)``, to every document.

    Null and empty texts have none. An input column of that name is replaced.
    """
    return _rows_with_secrets(docs, ledger, text).select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c != "secrets"), "secrets")


def without_secrets(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """The documents with every secret in their texts masked; all other columns stay
    as they are, whatever their names."""
    clean = _rows_with_secrets(docs, ledger, text)
    hidden = masked(F.col("row")[text], F.col("secrets"))
    return clean.select(*((hidden if c == text else F.col("row")[c]).alias(c) for c in docs.columns))


def _masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def mask(text, found):
        parts, at = [], 0
        for span in found:
            if span["end"] > at:
                parts += [text[at:max(at, span["start"])], f"[{span['kind']}]"]
                at = span["end"]
        return "".join(parts) + text[at:]

    return pd.Series([t if t is None or not len(s) else mask(t, s) for t, s in zip(texts, spans)],
                     dtype=object)


def masked(text: Column, secrets: Column) -> Column:
    """The text with each secret replaced by its kind in brackets; overlapping
    secrets are replaced together. A null text stays null."""
    return F.pandas_udf(_masked, "string")(text, secrets)


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """The secrets of every document: how many of the three basic kinds, a hash
    of their places, and the places of all kinds. With the ``ledger`` folder of an
    earlier run, only texts that are new since then are scanned."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = with_secrets(docs, ledger or new_work_dir(spark, "secret-ledger"))
    spans = F.col("secrets")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_joined(of("assign", "access", "hex")), 256).alias("base_sha256"),
        _joined(spans).alias("spans"))
