"""Personal data: known forms, and identifiers learnt from the words around them.

E-mail addresses, IP addresses, card numbers and phone numbers of a valid form
are found by pattern. They then serve as seeds. The two words before a seed make
a lexical pattern; a pattern is as good as the share of known values among all
identifier-like values that follow it, and a value is as likely an identifier
as its best pattern. The two scores feed each other for a few rounds, so values
in unusual forms are found where the wording gives them away.

Null and empty texts hold nothing. Equal rows get equal results. An added span
never overlaps one found by form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm import spans
from cdcflow.llm.ranking import join_rows
from cdcflow.session import reliable_checkpoint

KINDS = ["email", "ip", "card", "phone"]
# Each starts where its characters do, so that long runs are read once only.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?<![0-9][0-9]|[0-9][\x20-][0-9])(?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
# A word with five digits or more, or an at sign within it, up to its last letter or digit.
LIKELY = r"(?<!\S)(?:(?:[^\s0-9]*+[0-9]){5}(?:\S*[\p{L}\p{N}])?|[^\s@]++@\S*[\p{L}\p{N}])"
# Groups of digits that spaces, brackets, dots or hyphens join.
GROUPS = r"""(?<![^\s"'(\[{<:])\(?[0-9]{1,5}(?:[\x20().-]{1,3}[0-9]{2,5}){1,5}(?=\p{P}*+(?!\S))"""
# Signs of a match that begin with a rare character, so that most texts are passed over quickly.
EMAIL_SIGN = r"@(?<=[A-Za-z0-9._%+-]@)[A-Za-z0-9-]++\.[A-Za-z0-9-]"
LIKELY_SIGN = r"[0-9@](?:(?<=[^\s@]@)|(?<=[0-9])(?:[^\s0-9]*+[0-9]){4})"
GROUPS_SIGN = r"[0-9][\x20().-]{1,3}[0-9]{2}"
BEFORE = 80  # characters before a value that make its context


def by_form(text: Column) -> Column:
    """Spans of personal data in a valid form."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    return F.concat(
        spans.find(text, 0, EMAIL, EMAIL_SIGN),
        F.filter(spans.find(text, 1, IP), lambda s: s["value"].rlike(IP_PARTS)),
        F.filter(spans.find(text, 2, CARD), lambda s: F.call_function("luhn_check", digits(s))),
        F.filter(spans.find(text, 3, PHONE), lambda s: F.length(digits(s)).between(8, 15)))


def likely(text: Column) -> Column:
    """Spans that may be identifiers of any form. A number in groups may hold shorter ones."""
    groups = F.filter(spans.find(text, -1, GROUPS, GROUPS_SIGN), lambda s: F.regexp_count(s["value"], F.lit("[0-9]")) >= 5)
    return spans.distinct(F.concat(spans.find(text, -1, LIKELY, LIKELY_SIGN), groups))


def _with_context(text: Column, found: Column) -> Column:
    """Adds to each span the two words before it, in lower case and without punctuation.

    The start of the text stands for a word, so one word is enough there. Of very long words the last letters count."""
    def words(pieces: Column, s: Column) -> Column:
        before = spans.cut(pieces, F.greatest(s["start"] - BEFORE, F.lit(0)), s["start"])
        before = F.concat(F.when(s["start"] <= BEFORE, "| ").otherwise(""), before)
        last = F.regexp_extract(before, r"((?:\S++\s++)?\S++)\s*+$", 1)
        return F.trim(F.regexp_replace(F.lower(last), r"[^\p{L}]+", " "))

    def mentions(found: Column) -> Column:
        return spans.let(spans.blocks(F.when(F.size(found) > 0, text)), lambda pieces: F.transform(found, lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lower(s["value"]).alias("value"),
            words(pieces, s).alias("context"))))

    return spans.let(found, mentions)


def score_values(mentions: DataFrame, rounds: int = 3, least_known: int = 4) -> DataFrame:
    """Scores (value, kind, score) of values of unknown kind.

    `mentions` has value, context and kind, which is -1 where it isn't known.
    A pattern counts from `least_known` known values on, and one more value
    that isn't known is assumed for each.
    """
    edges = reliable_checkpoint(mentions.where(F.col("context") != "").groupBy("context", "value").agg(
        F.max("kind").alias("kind")))
    sizes = edges.groupBy("context").agg(F.count("*").alias("values"))
    seeds = edges.where("kind >= 0").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    unknown = edges.where("kind < 0").select("context", "value").join(seeds, "value", "left_anti")
    learnt = seeds.limit(0)
    for _ in range(rounds):
        known = edges.select("context", "value").join(seeds.unionByName(learnt), "value")
        patterns = (known.groupBy("context", "kind").agg(F.sum("score").alias("hits"))
                    .where(F.col("hits") >= least_known).join(sizes, "context")
                    .select("context", "kind", (F.col("hits") / (F.col("values") + 1)).alias("score")))
        learnt = reliable_checkpoint(unknown.join(patterns, "context").groupBy("value", "kind").agg(
            F.max("score").alias("score")))
    return learnt


def find_personal_data(df: DataFrame, text: str = "text", keep: list[str] | None = None,
                       confident: float = 0.8) -> DataFrame:
    """Each row's kept columns with its spans `found` by form and `added` from context."""
    kept = F.struct(*[F.col(c) for c in (df.columns if keep is None else keep)], F.lit(0).alias("_"))
    whole = df.select(kept.alias("kept"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = whole.select("kept", "text", by_form(F.col("text")).alias("found"))
    rows = rows.withColumn("likely", spans.outside(likely(F.col("text")), F.col("found")))
    rows = reliable_checkpoint(rows.select(
        "kept", F.monotonically_increasing_id().alias("row"), "found",
        _with_context(F.col("text"), F.concat("found", "likely")).alias("mentions")))
    mentions = rows.select("row", F.inline("mentions"))
    learnt = score_values(mentions).where(F.col("score") >= confident)
    best = learnt.groupBy("value").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))
    added = mentions.where("kind < 0").drop("kind").join(best, "value")
    found = spans.with_added(rows.drop("mentions"), added)
    columns = [F.col("kept")[c].alias(c) for c in (df.columns if keep is None else keep) if c not in ("found", "added")]
    return found.select(*columns, "found", spans.widest(F.col("added")).alias("added"))


def mask_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with all personal data in their text replaced by its kind, as in [EMAIL]."""
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("print"))
    found = find_personal_data(rows.select("key", "print", "text"), "text", ["key", "print"])
    found = found.select("key", "print", F.concat("found", "added").alias("spans")).where(F.size("spans") > 0)
    masked = join_rows(rows, found.dropDuplicates(["key", "print"]), ["key", "print"], "left")
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(spans.mask(F.col("text"), F.col("spans"), KINDS))
    return masked.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in df.columns])
