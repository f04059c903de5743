"""Drops lines that many documents share, such as menus, notices and footers.

Lines are compared by their text without outer white space and A-Z in lower
case. A line that enough documents hold stays only in the one with the largest
key. Every line is counted over the whole table by a 128-bit hash; only the
places of dropped lines travel back to the texts.

A null or empty text is one empty line. Rows that share a key count as one
document, and so do all rows without a key, which come before any other. An
empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.ranking import written

SPACES = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same."""
    return F.translate(F.btrim(line, F.lit(SPACES)), CAPITALS, CAPITALS.lower())


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 20,
                        min_documents: int = 3) -> DataFrame:
    """The same rows with repeated lines taken out of `text`, and how many lines it had
    (`n_lines`) and lost (`n_dropped`). Other columns stay, but for any of these two names.

    Lines shorter than `min_length` characters never go, nor do those in fewer
    than `min_documents` documents.
    """
    # All input columns stand in one struct, so that no name can clash.
    rows = written(df.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")), "lines")
    cut = F.split(F.coalesce(F.col("row")[text], F.lit("")), "\n", -1)
    lines = (rows.select("id", F.col("row")[key].alias("document"), F.posexplode(cut).alias("at", "line"))
             .select("id", "document", "at", F.explode(F.array(line_key(F.col("line")))).alias("line"))
             .where(F.length("line") >= min_length)
             .select("id", "document", "at", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")))
    # Spark counts distinct documents in two steps, the first spread over lines and documents.
    # They are written, as a join can only split a very common line over tasks if it
    # does not share its shuffle with the count.
    shared = written(lines.groupBy("a", "b")
              .agg((F.count_distinct("document") + F.max(F.col("document").isNull().cast("int"))).alias("documents"),
                   F.max("document").alias("keeper"))
              .where(F.col("documents") >= min_documents).select("a", "b", "keeper"), "shared-lines")
    dropped = (lines.join(shared, ["a", "b"]).where(~F.col("document").eqNullSafe(F.col("keeper")))
               .groupBy("id").agg(F.collect_list("at").alias("dropped")))
    # explode(array(...)) cuts each text once, not once for each line that is picked.
    texts = (rows.join(dropped, "id", "left")
             .select("row", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
                     F.explode(F.array(cut)).alias("lines")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    columns = {c: F.col("row")[c] for c in df.columns}
    columns |= {text: F.array_join(F.transform(kept, lambda at: F.col("lines")[at]), "\n"),
                "n_lines": F.size("lines").cast("long"), "n_dropped": F.size("dropped").cast("long")}
    return texts.select(*[column.alias(name) for name, column in columns.items()])
