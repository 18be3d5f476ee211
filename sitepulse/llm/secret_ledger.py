"""Secret scanning with an incremental ledger of contents.

Every text is addressed by its SHA-256. The ledger records which contents were scanned under which version of the rules
and what was found. A scan reads only contents that the ledger lacks for the current rules, appends its findings, and
joins them back to all documents with that content. Copies are thus scanned once, and a later scan of a grown table
costs only its new texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import read_table, stored, whole_text
from sitepulse.llm.spans import SPAN, count_kind, find_spans, redact, span_text
from sitepulse.session import new_work_dir

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# A private key runs from its BEGIN line over header and base64 lines to its END line, or to the last base64 line if that is
# missing. Between lines there may also be quotes, quote marks of mails, and line ends written as \n.
BETWEEN = r"""(?:[\s>"'+,]|\\[nrt])"""
BASE64 = "[A-Za-z0-9+/=]"
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    rf"(?:{BETWEEN}++(?:Proc-Type|DEK-Info):(?:(?!\\[nr])[^\r\n])*+)*+"
    rf"""(?:{BETWEEN}++(?:{BASE64}{{16,}}+|{BASE64}++(?=\x20*+(?:[\r\n"'\\-]|\z))))*+"""
    rf"(?:{BETWEEN}*+-----END [A-Z ]{{0,40}}PRIVATE KEY-----)?+"
)
BASE_KINDS = ["assign", "access", "hex"]
# Kind, pattern, and the least length of the assigned value where one is asked for. Change RULES_VERSION with them.
RULES = [
    ("assign", ASSIGNMENT, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", None),
    ("hex", r"[0-9a-f]{32,}", None),
    ("private_key", PRIVATE_KEY, None),
    ("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", None),
    ("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", None),
]
RULES_VERSION = "2"
LEDGER = f"content binary, findings {SPAN}, rules string"


def _long_value(least: int):
    return lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 1)) >= least


def find_secrets(text: Column) -> Column:
    """All spans in order of start, then of the rules. The found text itself is left out, so no secret is stored."""
    found = []
    for place, (kind, pattern, least) in enumerate(RULES):
        valid = least and _long_value(least)
        found.append(
            F.transform(
                find_spans(text, kind, pattern, valid),
                lambda s: F.struct(s["start"], F.lit(place).alias("place"), s["stop"], s["kind"]),
            )
        )
    ordered = F.sort_array(F.concat(*found))
    return F.transform(
        ordered,
        lambda s: F.struct(
            s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), F.lit("").alias("found")
        ),
    ).cast(SPAN)


def content_address(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def ledger_rows(spark: SparkSession, ledger: str) -> DataFrame:
    """Ledger rows of the current rules; none if the ledger does not exist yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rules") == RULES_VERSION)


def scan(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """(doc_id, content, findings) per row of ``docs``; ``ledger`` is the ledger's folder, by default a fresh one.

    A null text counts as empty and has no findings; repeated rows are returned as often as they come; an empty table
    gives an empty result. A scan that was cut short leaves its finished contents or none in the ledger, and running it
    again completes them.
    """
    spark = docs.sparkSession
    ledger = ledger or f"{new_work_dir(spark, 'secret-ledger')}/contents"
    texts = docs.select("doc_id", whole_text().alias("text"))
    paths = stored(texts.select("doc_id", content_address(F.col("text")).alias("content")), "secret-paths")
    known = ledger_rows(spark, ledger).select("content")
    # One document stands for each unseen content; only these rows carry their text to the scan.
    unseen = (
        paths.groupBy("content").agg(F.min(F.xxhash64("doc_id")).alias("reader")).join(known, "content", "left_anti")
    )
    addressed = texts.select(
        content_address(F.col("text")).alias("content"), F.xxhash64("doc_id").alias("reader"), "text"
    )
    new = addressed.join(unseen.hint("shuffle_hash"), ["content", "reader"])
    new.select("content", find_secrets(F.col("text")).alias("findings"), F.lit(RULES_VERSION).alias("rules")).write.mode(
        "append"
    ).parquet(ledger)
    found = ledger_rows(spark, ledger).filter(F.size("findings") > 0).dropDuplicates(["content"])
    return paths.join(found.select("content", "findings"), "content", "left").select(
        "doc_id", "content", F.coalesce("findings", F.array().cast(SPAN)).alias("findings")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document."""
    rows = scan(read_table(spark, root, "documents"))
    base = F.filter("findings", lambda s: s["kind"].isin(BASE_KINDS))
    return rows.select(
        "doc_id",
        *[count_kind(F.col("findings"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("findings")).alias("spans"),
    )


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; same rows and columns."""
    found = scan(docs).filter(F.size("findings") > 0).dropDuplicates(["content"])
    found = found.select(F.col("content").alias("_secret_content"), F.col("findings").alias("_secret_spans"))
    rows = docs.join(found, content_address(whole_text()) == F.col("_secret_content"), "left")
    clean = redact(whole_text(), F.col("_secret_spans"))
    rows = rows.withColumn("text", F.when(F.col("_secret_spans").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)
