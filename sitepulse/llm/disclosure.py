"""Personal data, and the terms that give it away.

Patterns find the protected entities: mail and network addresses, card and phone numbers. Masking them is not enough where
another word of the text identifies the same person. How much a term tells about an entity follows from the corpus: the
pointwise mutual information of both, as a share of the entity's own information content. Terms that tell at least
``DISCLOSURE`` of it are spans of their own in the documents that hold the entity, and are generalised with it.

Every word beside the entities of a text is weighed. All counts are numbers of documents, copies included, so a copied page
changes both sides of a comparison alike. Copies are no evidence, though: a term needs ``MIN_SUPPORT`` documents in which the
entity stands in different company. All steps are DataFrame expressions, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import read_table, stored, whole_text
from sitepulse.llm.spans import SPAN, count_kind, find_spans, redact, span_text

NAME = "[A-Za-z0-9._%+-]"
HOST = "[A-Za-z0-9-]"
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
CONTEXT = 80  # characters on each side of an entity that tell copied occurrences from others
MIN_SUPPORT = 3
DISCLOSURE = 0.8


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Checksum of card numbers: from the right, every second digit counts double, with its own digits added."""
    values = F.transform(F.split(F.reverse(number), ""), lambda c: F.try_to_number(c, F.lit("9")).cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def valid_card(found: Column) -> Column:
    number = digits(found)
    return F.when(F.length(number).between(16, 19), passes_luhn(number)).otherwise(False)


def find_entities(text: Column) -> Column:
    """Spans of all protected entities, by kind and start."""
    return F.concat(
        find_spans(text, "email", rf"(?:\G|(?<!{NAME})){NAME}++@{HOST}++(?:\.{HOST}++)++"),
        find_spans(
            text,
            "ip",
            r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
            lambda m: F.regexp_like(m, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        ),
        find_spans(text, "card", r"[0-9](?:[\x20-]?[0-9])++", valid_card),
        find_spans(
            text, "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(8, 15)
        ),
    )


def company(text: Column, span: Column) -> Column:
    """Distinct lower-case words of four or more letters around a span, leaving out words that the window cuts."""
    first = F.greatest(span["start"] - CONTEXT, F.lit(0))
    before = F.substring(text, (first + 1).cast("int"), (span["start"] - first).cast("int"))
    after = F.substring(text, (span["stop"] + 1).cast("int"), F.lit(CONTEXT))
    around = F.concat(F.regexp_replace(before, r"^\S+", ""), F.lit(" "), F.regexp_replace(after, r"\S+$", ""))
    words = F.regexp_extract_all(F.lower(around), F.lit(r"(?<!\S)\p{L}{4,}(?=[.,;:!?]?(?:\s|$))"), F.lit(0))
    return F.array_sort(F.array_distinct(words))


def distinct_words(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), "")


def entity_rows(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, hash of the text, its entities with a hash of each and of the words around it, and all
    words outside them of a text with entities."""
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("spans", find_entities(F.col("text")))
    seen = F.transform(
        "spans",
        lambda s: F.struct(
            s["start"].alias("start"),
            s["stop"].alias("stop"),
            s["kind"].alias("kind"),
            F.xxhash64(s["kind"], F.lower(s["found"])).alias("entity"),
            F.xxhash64(company(F.col("text"), s)).alias("company"),
        ),
    )
    outside = F.aggregate("spans", F.col("text"), lambda text, s: F.replace(text, s["found"], F.lit(" ")))
    words = F.when(F.size("spans") > 0, distinct_words(outside))
    return rows.select("doc_id", F.xxhash64("text").alias("text_hash"), seen.alias("entities"), words.alias("words"))


def revealing_terms(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """(entity, term, share): terms that tell at least ``DISCLOSURE`` of an entity's information content."""
    # Each entity once per document, with a hash of its company there.
    known = F.array_distinct(F.transform("entities", lambda e: e["entity"]))
    own = lambda entity: F.transform(F.filter("entities", lambda e: e["entity"] == entity), lambda e: e["company"])
    held = F.transform(known, lambda entity: F.struct(entity.alias("entity"), F.xxhash64(own(entity)).alias("company")))
    rows = entities.filter(F.size("entities") > 0).select("words", F.explode(held).alias("e")).select("e.*", "words")
    recurring = rows.groupBy("entity", "company").agg(F.count("*").alias("n")).groupBy("entity").agg(
        F.sum("n").alias("n_entity"), F.count("*").alias("support")
    )
    recurring = stored(recurring.filter(F.col("support") >= MIN_SUPPORT).select("entity", "n_entity"), "recurring-entities")
    together = rows.join(recurring, "entity").select("entity", "n_entity", "company", F.explode("words").alias("term"))
    together = together.groupBy("entity", "n_entity", "term", "company").agg(F.count("*").alias("n"))
    together = together.groupBy("entity", "n_entity", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("support"))
    together = stored(together.filter(F.col("support") >= MIN_SUPPORT), "term-pairs")
    words = docs.select(F.explode(distinct_words(whole_text())).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = docs.count()
    content = F.log2(F.greatest(total / F.col("n_entity"), F.lit(2.0)))
    lost = F.log2(F.col("n_term") / F.col("n_both"))
    shares = together.join(words.filter(F.col("n_term") >= MIN_SUPPORT), "term").withColumn("share", 1 - lost / content)
    return shares.filter(F.col("share") >= DISCLOSURE).select("entity", "term", "share")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, spans) per row of ``docs``: entities by kind and start, then revealing terms.

    A null text counts as empty and has no spans; repeated rows are returned as often as they come; an empty table gives
    an empty result.
    """
    entities = stored(entity_rows(docs), "entities")
    # Terms consist of letters only, so they need no escaping. One pattern per entity keeps documents from meeting every term.
    terms = revealing_terms(docs, entities).groupBy("entity").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("terms"))
    terms = stored(terms, "revealing-terms")
    held = entities.select("doc_id", "text_hash", F.explode("entities.entity").alias("entity")).distinct()
    pattern = F.concat(F.lit(r"(?<!\p{L})(?iu:"), F.array_join(F.collect_set("terms"), "|"), F.lit(r")(?!\p{L})"))
    patterns = stored(held.join(terms, "entity").groupBy("doc_id", "text_hash").agg(pattern.alias("pattern")), "patterns")
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text")).alias("t")
    same = F.col("t.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("t.text_hash") == F.col("p.text_hash"))
    found = texts.join(patterns.alias("p"), same).select(
        F.col("t.doc_id").alias("doc_id"),
        F.col("t.text_hash").alias("text_hash"),
        find_spans(F.col("text"), TERM, F.col("pattern")).alias("terms"),
    )
    found = found.dropDuplicates(["doc_id", "text_hash"]).alias("f")
    rows = entities.alias("e")
    same = F.col("e.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("e.text_hash") == F.col("f.text_hash"))
    plain = lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), F.lit("").alias("found")
    )
    spans = F.concat(
        F.transform("entities", plain).cast(SPAN),
        F.coalesce(F.transform("terms", plain).cast(SPAN), F.array().cast(SPAN)),
    )
    return rows.join(found, same, "left").select("e.doc_id", "e.text_hash", spans.alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with entities and revealing terms generalised to their kind in brackets; same rows and columns."""
    found = find_personal_data(docs).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = found.select(
        F.col("doc_id").alias("_found_id"), F.col("text_hash").alias("_found_text"), F.col("spans").alias("_found_spans")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_found_id")) & (F.xxhash64(whole_text()) == F.col("_found_text"))
    clean = F.when(F.col("_found_spans").isNull(), F.col("text")).otherwise(redact(whole_text(), F.col("_found_spans")))
    return docs.join(found, same, "left").withColumn("text", clean).select(*docs.columns)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    rows = find_personal_data(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return rows.select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
