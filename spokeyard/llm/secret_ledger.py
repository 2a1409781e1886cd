"""Find secrets in every version of every text, scanning each distinct text once per set of rules.

A ledger on shared storage keeps one row per text (addressed by its digest)
and version of the rules, with the spans found, also when there are none.  A
scan looks up which texts the ledger lacks for the present rules, scans only
those, appends them, and joins the findings back to every row that holds the
text.  A scan repeated after a stop may append a text twice; readers take one.

Spans are counted in code points, end exclusive.  Null texts are empty.  Rows
may repeat and may lack an id: each row gets the findings of its own text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: its pattern, the group whose length counts, the least length, and a cheap first test."""

    kind: str
    pattern: str
    group: int
    least: int
    first_test: str


# Change the version with any rule: texts are then scanned again.
RULES_VERSION = "1"
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, r"(?i:passw|secret|token|api_?key)"),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    Rule("hex", r"[0-9a-f]+", 0, 24, "[0-9a-f]{24}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, "PRIVATE KEY-----"),
)
SPANS = "array<struct<start:int,rule:int,end:int>>"


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Matches of one rule.  Positions follow from the lengths of the matches and of the text between them."""
    pattern = F.lit(rule.pattern)
    matches, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, rule.pattern, -1)
    counted = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    steps = F.arrays_zip(
        F.transform(matches, F.char_length).alias("match"), F.transform(between, F.char_length).alias("skip"), F.transform(counted, F.char_length).alias("counted")
    )

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["skip"]
        end = start + x["match"]
        found = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["counted"] >= rule.least, F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    found = F.aggregate(F.slice(steps, F.lit(1), F.size(matches)), begin, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.first_test), found).otherwise(F.array().cast(SPANS))


def find_secrets(text: Column) -> Column:
    """All spans of a text by start, then by the order of the rules."""
    return F.array_sort(F.concat(*(_spans(text, i, rule) for i, rule in enumerate(RULES))))


def _read_ledger(documents: DataFrame, path: str) -> DataFrame | None:
    spark = documents.sparkSession
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location):
        return None
    return spark.read.schema(f"blob string, rules string, spans {SPANS}").parquet(path)


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """Bring the ledger at the path ``ledger`` up to date with ``versions`` (doc_id, text) and return (doc_id, blob, spans) for each of its rows."""
    text = F.coalesce("text", F.lit(""))
    addressed = versions.select("doc_id", F.sha2(text, 256).alias("blob"))
    blobs = addressed.groupBy("blob").agg(F.min("doc_id").alias("one_id"))
    known = _read_ledger(versions, ledger)
    if known is not None:
        blobs = blobs.join(known.where(F.col("rules") == RULES_VERSION), "blob", "left_anti")
    texts = versions.select(F.col("doc_id").alias("one"), text.alias("content"))
    unseen = blobs.join(texts, F.col("one_id").eqNullSafe(F.col("one")) & (F.sha2("content", 256) == F.col("blob")))
    scanned = unseen.select("blob", F.lit(RULES_VERSION).alias("rules"), find_secrets(F.col("content")).alias("spans"))
    scanned.dropDuplicates(["blob"]).write.mode("append").parquet(ledger)
    findings = _read_ledger(versions, ledger).where(F.col("rules") == RULES_VERSION).dropDuplicates(["blob"]).select("blob", "spans")
    return addressed.join(findings, "blob").select("doc_id", "blob", "spans")


def span_text(spans: Column, kinds: int = len(RULES)) -> Column:
    """``kind:start:end`` of the spans of the first ``kinds`` rules, joined by commas."""
    names = F.array(*(F.lit(rule.kind) for rule in RULES))
    chosen = F.filter(spans, lambda x: x["rule"] < kinds)
    return F.array_join(F.transform(chosen, lambda x: F.concat_ws(":", names[x["rule"]], x["start"].cast("string"), x["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    number = next(i for i, rule in enumerate(RULES) if rule.kind == kind)
    return F.size(F.filter(spans, lambda x: x["rule"] == number)).cast("long")
