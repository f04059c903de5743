"""Serving catalog: namespace, external lake table and the deduplicated view."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from cdcflow import schemas


def create_database(spark: SparkSession, db: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


# Columns that mirror tables store besides the served ones.
MIRROR_COLUMNS = "`_deleted` boolean, `_server_id` bigint, `_file` string, `_pos` bigint, `_row` int"


def register_table(spark: SparkSession, name: str, path: str, folders: list[tuple[int, str]],
                   schema: T.StructType = schemas.SERVING_SCHEMA, mirror: bool = False) -> None:
    """Declares the lake (`version=<v>/routeid=<r>/` folders) as an external table,
    and adds only the given complete folders as partitions, so an incomplete
    version stays invisible to queries through the table. Folders of a table
    with key ranges are given as `<r>/key_range=<n>`. Registering again adds new
    folders; a table that points elsewhere is declared anew."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where = where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toString()
    if spark.catalog.tableExists(name):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        if [r["data_type"] for r in rows] != [where]:
            drop_table(spark, name)
    parts = [{"version": str(int(v))} | dict(p.split("=") for p in f"routeid={r}".split("/")) for v, r in folders]
    ranged = any("key_range" in p for p in parts)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "routeid")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, {MIRROR_COLUMNS + ', ' if mirror else ''}`version` bigint, "
              f"`routeid` int{', `key_range` bigint' if ranged else ''}) USING parquet "
              f"PARTITIONED BY (version, routeid{', key_range' if ranged else ''}) LOCATION '{where}'")
    # Partitions are added in chunks so a lake with many folders does not make
    # one enormous statement.
    for i in range(0, len(parts), 500):
        added = " ".join("PARTITION (" + ", ".join(f"{k}={int(v)}" for k, v in p.items()) + ")" for p in parts[i:i + 500])
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")


def dedup_view_sql(table: str, mirror: bool = False) -> str:
    """The serving query: one row per report, numbered copies filtered to the first,
    in key order. Copies are numbered newest version first, so the kept copy is
    stated; those of mirror tables by log position, and deleted reports are left out."""
    cols = ", ".join(schemas.SERVING_COLUMNS)
    order = ("_server_id DESC, _file DESC, _pos DESC, _row DESC, _deleted" if mirror else
             "version DESC, event_time DESC NULLS LAST, routeid DESC")
    return (f"SELECT {cols}, CAST(dedup AS BIGINT) AS dedup FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY {order}) AS dedup FROM {table}) ranked "
            f"WHERE dedup = 1{' AND NOT _deleted' if mirror else ''} ORDER BY record_id")


def save_view(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def drop_view(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drops the definition; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_database(spark: SparkSession, db: str) -> None:
    """Drops the namespace without cascade: it must be empty."""
    spark.sql(f"DROP DATABASE IF EXISTS `{db}` RESTRICT")


def setup_serving(spark: SparkSession, db: str, table: str, view: str, path: str,
                  folders: list[tuple[int, str]], mirror: bool = False) -> str:
    """Creates the namespace, registers the lake and saves the dedup view; idempotent.
    Called again after a batch, it shows the batch's folders too.
    Returns the view's qualified name."""
    create_database(spark, db)
    register_table(spark, f"{db}.{table}", path, folders, mirror=mirror)
    save_view(spark, f"{db}.{view}", dedup_view_sql(f"{db}.{table}", mirror))
    return f"{db}.{view}"


def show_versions(spark: SparkSession, db: str, table: str, view: str, path: str, versions: list[int],
                  folders: list[tuple[int, str]]) -> list[tuple[int, int, int, int]]:
    """Adds each version's complete folders to the serving table, oldest first, and
    tells what it then shows: (version, folders added, rows of the table, rows of the view)."""
    shown = []
    for version in sorted(versions):
        new = [f for f in folders if f[0] == version]
        name = setup_serving(spark, db, table, view, path, new)
        shown.append((version, len(new), spark.table(f"{db}.{table}").count(), spark.table(name).count()))
    return shown


def teardown_serving(spark: SparkSession, db: str, table: str, view: str) -> None:
    """Drops the view and table, then the namespace; the lake's files stay."""
    drop_view(spark, f"{db}.{view}")
    drop_table(spark, f"{db}.{table}")
    drop_database(spark, db)


def write_partitioned(df, path: str, by: list[str] | str, mode: str = "overwrite") -> None:
    """Writes Parquet with one folder per value of `by`. The rebalance hint lets
    adaptive execution split a hot value over several writers, while each
    folder still gets few, large files."""
    by = [by] if isinstance(by, str) else list(by)
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path)


def register_folder_table(spark: SparkSession, name: str, path: str) -> None:
    """Registers Parquet written with partition folders as an external table and
    adds the partitions found under it."""
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)
