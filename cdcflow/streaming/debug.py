"""Printing decoded rows of a stream while diagnosing a pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def debug_sink(stream: DataFrame, format: str = "console", name: str | None = None,
               truncate: bool = False) -> StreamingQuery:
    """Starts an append-mode sink that shows each micro-batch's rows.

    'console' prints them; 'memory' keeps them in a table named `name`
    (tests and notebooks query it with spark.table(name)).
    """
    w = stream.writeStream.outputMode("append").format(format)
    if format == "console":
        w = w.option("truncate", str(truncate).lower())
    if name:
        w = w.queryName(name)
    return w.start()
