"""Positions of regular-expression matches in texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
#: Matches placed at a time, so that the time taken grows with their number and not its square.
CHUNK = 256


class Kind(NamedTuple):
    """What to look for: a Java pattern, which matches count, and a string that every match holds."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    needs: str | None = None


CHUNKS = "matches in chunks"


def none_of(kind: str) -> Column:
    """An empty array of this type."""
    return F.array().cast(f"array<{kind}>")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once even if it is used for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_runs(array: Column) -> Column:
    """The array cut into runs of at most CHUNK elements; null if it is empty."""
    return once(array, lambda a: F.when(F.size(a) > 0, F.transform(
        F.sequence(F.lit(1), F.size(a), F.lit(CHUNK)), lambda i: F.slice(a, i, CHUNK))))


def _joined(gap: Column) -> Column:
    """What the match after ``gap`` is joined to: the characters since the last blank or match."""
    return F.when(F.substring(gap, -1, 1).rlike(r"\S"), F.regexp_extract(gap, r"(?<!\S)\S++$", 0)).otherwise("")


def _placed(kind: str, parts: Column, at: Column) -> Column:
    """The spans of some matches, the first of which comes after ``at`` characters and its gap."""
    return F.aggregate(
        parts, F.struct(at.alias("at"), none_of(SPAN).alias("spans")),
        lambda acc, part: F.struct(
            (acc.at + part.gap + F.length(part.value)).alias("at"),
            F.array_append(acc.spans, F.struct(
                F.lit(kind).alias("kind"), (acc.at + part.gap).alias("start"),
                (acc.at + part.gap + F.length(part.value)).alias("end"), part.value.alias("value"),
                part.before.alias("before"))).alias("spans")),
        lambda acc: acc.spans)


def add_spans(df: DataFrame, text: str, kinds: list[Kind]) -> DataFrame:
    """Add an array of spans for each kind, named like the kind: leftmost, non-overlapping matches.

    Offsets count characters (code points) from 0; the end is exclusive.  A match that isn't
    valid is dropped, and what it covers isn't searched again.  ``text`` must not be null.
    """
    for kind in kinds:
        found = F.regexp_extract_all(F.col(text), F.lit(kind.pattern), F.lit(0))
        if kind.needs:
            found = F.when(F.contains(F.col(text), F.lit(kind.needs)), found).otherwise(none_of("string"))
        df = df.withColumn(kind.name, found)
    # what lies between the matches gives their offsets
    for kind in kinds:
        value = F.col(kind.name)
        between = F.slice(F.split(F.col(text), kind.pattern, -1), F.lit(1), F.size(value))
        parts = F.zip_with(between, value, lambda gap, match: F.struct(
            F.length(gap).alias("gap"), match.alias("value"), _joined(gap).alias("before")))
        df = df.withColumn(CHUNKS, in_runs(parts))
        size = lambda chunk: F.aggregate(chunk, F.lit(0), lambda n, part: n + part.gap + F.length(part.value))
        placed = F.flatten(F.aggregate(
            CHUNKS, F.struct(F.lit(0).alias("at"), none_of(f"array<{SPAN}>").alias("spans")),
            lambda acc, chunk: F.struct((acc.at + size(chunk)).alias("at"),
                                        F.array_append(acc.spans, _placed(kind.name, chunk, acc.at)).alias("spans")),
            lambda acc: acc.spans))
        spans = F.coalesce(placed, none_of(SPAN))
        df = df.withColumn(kind.name, F.filter(spans, lambda s: kind.valid(s.value)) if kind.valid else spans)
    return df.drop(CHUNKS)


def each_run(spans: Column, others: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """``step(run, near)`` for each run of ``spans``, joined to one array with elements of type ``kind``.

    ``near`` holds those of ``others`` that touch the text from the run's first to its last
    character, so a text with very many spans isn't searched whole for each of them.
    """
    reach = F.transform(in_runs(spans), lambda run: F.struct(
        run.alias("run"), F.array_min(run.start).alias("low"), F.array_max(run.end).alias("high")))
    pairs = once(others, lambda found: F.transform(reach, lambda r: F.struct(
        r.run.alias("run"), F.filter(found, lambda o: (o.start < r.high) & (r.low < o.end)).alias("near"))))
    return F.coalesce(F.flatten(F.transform(pairs, lambda p: step(p.run, p.near))), none_of(kind))


def overlaps(span: Column, others: Column) -> Column:
    """Whether ``span`` shares a character with any span of the array ``others``."""
    return F.exists(others, lambda o: (o.start < span.end) & (span.start < o.end))


def apart(spans: Column, others: Column, kind: str = SPAN) -> Column:
    """Those of ``spans``, in their order, that share no character with any of ``others``."""
    return each_run(spans, others, lambda run, near: F.filter(run, lambda s: ~overlaps(s, near)), kind)


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas; empty without spans."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _masked(stretch: Column, begin: Column, run: Column) -> Column:
    """``stretch``, which begins at character ``begin`` of its text, with the spans of ``run`` replaced."""
    return F.aggregate(
        run, F.struct(stretch.alias("stretch"), begin.alias("begin"), begin.alias("at"), none_of("string").alias("parts")),
        lambda acc, s: F.when(s.end <= acc.at, acc).otherwise(F.struct(
            acc.stretch.alias("stretch"), acc.begin.alias("begin"), s.end.alias("at"),
            F.when(s.start < acc.at, acc.parts).otherwise(F.concat(acc.parts, F.array(
                F.substring(acc.stretch, acc.at - acc.begin + 1, s.start - acc.at), F.concat(F.lit("["), s.kind, F.lit("]")))))
            .alias("parts"))),
        lambda acc: F.array_join(acc.parts, ""))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans are replaced together."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, s.end, F.upper(s.kind).alias("kind"))))
    # each run of spans is cut from its own stretch of the text, so long texts aren't walked for every span
    stretches = F.transform(in_runs(ordered), lambda run: F.struct(run.alias("run"), F.array_max(run.end).alias("high")))
    cut = F.aggregate(
        stretches, F.struct(F.lit(0).alias("at"), none_of("string").alias("parts")),
        lambda acc, s: F.struct(
            F.greatest(acc.at, s.high).alias("at"),
            F.array_append(acc.parts, _masked(
                F.substring(text, acc.at + 1, F.greatest(s.high - acc.at, F.lit(0))), acc.at, s.run)).alias("parts")),
        lambda acc: F.concat(F.array_join(acc.parts, ""), F.substring(text, acc.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)
