"""Pattern matches with their positions, as DataFrame expressions.

Spark returns the matches of a pattern and the pieces between them, both in order. Their lengths add up to positions in
code points. Patterns use possessive quantifiers where a text could make a plain one retry without end; ``\\G`` lets a
match begin right after the one before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:bigint,stop:bigint,kind:string,found:string>>"


def find_spans(text: Column, kind: str, pattern: str | Column, valid: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that pass ``valid``, as an array of ``SPAN`` elements."""
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    matches = F.regexp_extract_all(text, regex, F.lit(0))
    gaps = F.split(text, regex, -1)
    steps = F.zip_with(
        matches,
        F.slice(gaps, 1, F.size(matches)),
        lambda match, gap: F.struct(match.alias("found"), F.length(gap).cast("bigint").alias("gap")),
    )

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        stop = start + F.length(item["found"])
        span = F.struct(start.alias("start"), stop.alias("stop"), F.lit(kind).alias("kind"), item["found"].alias("found"))
        added = F.array_append(state["spans"], span)
        kept = added if valid is None else F.when(valid(item["found"]), added).otherwise(state["spans"])
        return F.struct(stop.alias("at"), kept.cast(SPAN).alias("spans"))

    nothing = F.array().cast(SPAN)
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), nothing.alias("spans"))
    return F.when(F.regexp_like(text, regex), F.aggregate(steps, begin, step, lambda state: state["spans"])).otherwise(nothing)


def span_text(spans: Column) -> Column:
    """``kind:start:stop`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans leave one mark."""

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        marked = F.concat(state["parts"], F.array(before, F.concat(F.lit("["), span["kind"], F.lit("]"))))
        parts = F.when(span["start"] >= state["at"], marked).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), parts.alias("parts"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text))
    )
    return F.aggregate(F.sort_array(spans), begin, step, rest)
