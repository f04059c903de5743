"""Finding pattern matches with their positions in DataFrame expressions.

A span is a struct (kind, start, end, value): `kind` is an index into the list
of kinds that the caller works with, and positions count code points, end
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:int,start:int,end:int,value:string>"
NONE = f"array<{SPAN}>"


POWERS = [1 << i for i in range(31)]
BLOCK = 512  # characters


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once even where inner functions use it for every entry."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array, each pass reaching twice as far back as the one before.

    `combine` takes what came before, which is null at the beginning, and the entry.
    """
    def reach(done: Column, by: Column) -> Column:
        return F.transform(done, lambda x, i: combine(F.get(done, i - by), x))

    return let(values, lambda v: F.aggregate(F.filter(F.lit(POWERS), lambda by: by < F.size(v)), v, reach))


def find(text: Column, kind: int, pattern: str, sign: str | None = None) -> Column:
    """All matches of a Java regular expression, leftmost first and without overlap.

    The text between matches gives their positions: each ends where the lengths so far do.
    `sign` is a faster expression that every text with a match has; only texts that have it are searched.
    """
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps"))

    def place(found: Column) -> Column:
        sizes = F.transform(found["hits"], lambda hit, i: F.length(F.get(found["gaps"], i)) + F.length(hit))
        ends = running(sizes, lambda before, size: F.coalesce(before, F.lit(0)) + size)
        return F.zip_with(found["hits"], ends, lambda hit, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("value")))

    return F.when(text.rlike(sign or pattern), let(parts, place).cast(NONE)).otherwise(F.array().cast(NONE))


def blocks(text: Column) -> Column:
    """The text in pieces of equal length, from which `cut` takes parts without reading from the beginning."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))


def cut(pieces: Column, start: Column, end: Column) -> Column:
    """The text from `start` to `end`, given its `blocks`; nothing if the end comes first."""
    first, last = (F.floor(at / BLOCK).cast("int") for at in (start, end))
    # (`slice` would copy all pieces first.)
    near = F.array_join(F.transform(F.sequence(first, F.greatest(first, last)), lambda i: F.get(pieces, i)), "")
    return F.substr(near, start - first * BLOCK + 1, F.greatest(end - start, F.lit(0)))


def count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def outside(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others.

    In order of position, a span meets its end after all others that begin
    before it. It overlaps one of them if the furthest ends after its start.
    """
    def sweep(events: Column) -> Column:
        ends = F.transform(events, lambda e: F.when(e["other"], e["span"]["end"]).otherwise(0))
        return let(running(ends, F.greatest), lambda furthest: F.transform(
            F.filter(events, lambda e, i: ~e["other"] & (F.get(furthest, i) <= e["span"]["start"])), lambda e: e["span"]))

    def event(at: str, other: bool) -> Callable[[Column], Column]:
        return lambda s: F.struct(s[at].alias("at"), F.lit(other).alias("other"), s.alias("span"))

    return let(F.array_sort(F.concat(
        F.transform(spans, event("end", False)), F.transform(others, event("start", True)))), sweep)


def distinct(spans: Column) -> Column:
    """The spans in order, each once. (`array_distinct` compares all pairs of structs.)"""
    return let(F.array_sort(spans), lambda listed: F.filter(listed, lambda s, i: ~s.eqNullSafe(F.get(listed, i - 1))))


def widest(spans: Column) -> Column:
    """The spans that lie within no longer one.

    Of the spans that begin no later, the one that ends last, or the longest of those, holds any that lies within one.
    """
    def reach(s: Column) -> Column:
        return F.struct(s["end"].alias("end"), (-s["start"]).alias("start"))

    def sweep(listed: Column) -> Column:
        return let(running(F.transform(listed, lambda e: reach(e["span"])), F.greatest), lambda furthest: F.transform(
            F.filter(listed, lambda e, i: F.get(furthest, i) == reach(e["span"])), lambda e: e["span"]))

    return let(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("end"), s.alias("span")))), sweep)


def joined(spans: Column, kinds: list[str], by_start: bool = False) -> Column:
    """kind:start:end of all spans, joined by commas, in order of kind and start or of start and kind."""
    order = ("start", "kind", "end") if by_start else ("kind", "start", "end")
    listed = F.array_sort(F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in order])))
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(listed, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask(text: Column, spans: Column, kinds: list[str]) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans leave no part of either."""
    listed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                s["kind"].alias("kind"))))
    names = F.lit([f"[{k.upper()}]" for k in kinds])

    def replace(of: Column) -> Column:
        done = lambda i: F.coalesce(F.get(of["ends"], i - 1), F.lit(0))
        parts = F.transform(of["listed"], lambda s, i: F.concat(cut(of["blocks"], done(i), s["start"]), F.get(names, s["kind"])))
        return F.concat(F.array_join(parts, ""), cut(of["blocks"], done(F.size(of["ends"])), F.length(text)))

    return let(listed, lambda spans: let(F.struct(
        spans.alias("listed"), running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("ends"),
        blocks(text).alias("blocks")), replace))


def with_added(found: DataFrame, added: DataFrame, name: str = "added") -> DataFrame:
    """Joins added spans (row, kind, start, end, value) to their row's found spans, as an array."""
    per_row = added.groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end", "value")).alias(name))
    return found.join(per_row, "row", "left").withColumn(name, F.coalesce(F.col(name).cast(NONE), F.array().cast(NONE)))
