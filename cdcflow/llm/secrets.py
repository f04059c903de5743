"""Secrets in text, told apart by how many owners hold them.

Assigned passwords and keys, access key ids and long hexadecimal strings are
found by form. Over the whole corpus, each value is then counted by the distinct
repositories and owners that hold it: a value that many owners or very many
repositories share is an example copied from some manual, one that stays with
its owner looks live. Live values are also reported where they stand alone,
without the words that gave them away elsewhere: as a word of their own, after
an equals sign, or as a part of a path. Punctuation around a value is not part
of what it is known by.

Null and empty texts hold nothing. A repository without an owner is an owner of
its own. Equal rows get equal results and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm import spans
from cdcflow.llm.ranking import number_rows, written
from cdcflow.session import reliable_checkpoint

KINDS = ["assign", "access", "hex"]
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f](?<![0-9a-f][0-9a-f])[0-9a-f]{23,}+"
LEAST = 6  # characters of a secret
# Where a bare credential may stand: a whole run of its characters, a part between = and /, or all that follows a =.
BARE = [r"[A-Za-z0-9+/_.=-]{6,}+", r"[A-Za-z0-9+_.-]{6,}+", r"(?<==)[A-Za-z0-9+/_.=-]{6,}+"]
EDGE = "./=_-"


def credential(kind: Column, value: Column) -> Column:
    """The secret within a match: for assignments, what is assigned."""
    return F.when(kind == 0, F.regexp_extract(value, ASSIGN, 1)).otherwise(value)


def core(value: Column) -> Column:
    """What a secret is known by: its value without punctuation at either end, if enough is left."""
    inner = F.btrim(value, F.lit(EDGE))
    return F.when(F.length(inner) >= LEAST, inner).otherwise(value)


def core_span(span: Column) -> Column:
    """The span of a word's core."""
    value = core(span["value"])
    cut = F.when(value == span["value"], 0).otherwise(F.length(span["value"]) - F.length(F.ltrim(span["value"], F.lit(EDGE))))
    start = span["start"] + cut
    return F.struct(span["kind"].alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))


def by_form(text: Column) -> Column:
    assigned = F.filter(spans.find(text, 0, ASSIGN), lambda s: F.length(credential(s["kind"], s["value"])) >= LEAST)
    return F.concat(assigned, spans.find(text, 1, ACCESS), spans.find(text, 2, HEX))


def ownership(values: DataFrame) -> DataFrame:
    """Counts of distinct repositories and owners for each value of (secret, repository, owner).

    Every step combines equal rows before it shuffles, so a value that is
    everywhere costs each task one row per owner.
    """
    held = values.distinct().groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    return held.groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def find_secrets(df: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text",
                 keep: list[str] | None = None, most_owners: int = 2, most_repositories: int = 10) -> DataFrame:
    """Each row's kept columns with its spans `found` by form, the live values
    `added` where they stand alone, and how many found ones are `live` or
    `shared` by more than `most_owners` owners or `most_repositories` repositories."""
    keep = df.columns if keep is None else keep
    whole = F.coalesce(F.col(text), F.lit(""))
    held_by = F.xxhash64(F.lit(1), repository)
    rows = number_rows(df.select(
        F.struct(*[F.col(c) for c in keep], F.lit(0).alias("_")).alias("kept"), held_by.alias("_repository"),
        F.when(F.col(owner).isNull(), held_by).otherwise(F.xxhash64(F.lit(2), owner)).alias("_owner"),
        whole.alias("_text"), by_form(whole).alias("found")), "row")
    known = rows.select("row", "_repository", "_owner", F.inline("found")).select(
        "row", "_repository", "_owner", F.xxhash64(core(credential(F.col("kind"), F.col("value")))).alias("secret"))

    # Nearly every word may be a bare credential, so words meet the known secrets before anything is shuffled.
    words = F.concat(*[F.regexp_extract_all("_text", F.lit(p), F.lit(0)) for p in BARE])
    bare = rows.select("row", "_repository", "_owner", F.explode(F.array_distinct(words)).alias("word"))
    bare = bare.select("row", "_repository", "_owner", core(F.col("word")).alias("value"))
    bare = reliable_checkpoint(bare.withColumn("secret", F.xxhash64("value")).join(
        written(known.select("secret").distinct(), "secrets"), "secret"))

    holders = [d.select("secret", F.col("_repository").alias("repository"), F.col("_owner").alias("owner"))
               for d in (known, bare)]
    is_live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    counts = reliable_checkpoint(ownership(holders[0].union(holders[1])).select("secret", is_live.alias("is_live")))

    live = bare.join(counts.where("is_live"), "secret").select("row", "value").distinct()
    places = rows.join(live, "row", "left_semi").select(
        "row", F.inline(F.concat(*[spans.find(F.col("_text"), 0, p) for p in BARE])))
    added = places.select("row", F.inline(F.array(core_span(F.struct("kind", "start", "value"))))).join(live, ["row", "value"])
    of_row = known.join(counts, "secret").groupBy("row").agg(
        F.count_if("is_live").alias("live"), F.count_if(~F.col("is_live")).alias("shared"))
    out = spans.with_added(rows.drop("_repository", "_owner", "_text"), added).join(of_row, "row", "left")
    out = out.withColumn("added", spans.widest(spans.outside(F.col("added"), F.col("found"))))
    made = ["found", "added", "live", "shared"]
    return out.fillna(0, ["live", "shared"]).select(*[F.col("kept")[c].alias(c) for c in keep if c not in made], *made)
