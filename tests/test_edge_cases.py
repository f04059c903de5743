"""Hand-built inputs with odd rows: decoding, validation, merge policies, feed
parsing and the laws the operators obey. All messages here are made up for
the tests."""

import json

from pyspark.sql import functions as F

from cdcflow import schemas
from cdcflow.operators.decode import decode_changes, distinct_messages
from cdcflow.operators.graph import connected_components
from cdcflow.operators.sketches import stratified_sample
from cdcflow.sources.schema_infer import leaf_fields


def row(rid, route=1, kph=10, t=1_700_000_000_000, **kw):
    r = {"record_id": rid, "id": 7, "routeId": route, "directionId": "1_0_1", "predictable": 1,
         "secsSinceReport": 3, "kph": kph, "heading": 90, "lat": 45.5, "lon": -73.6,
         "leadingVehicleId": None, "event_time": t}
    r.update(kw)
    return r


def msg(op, after=None, before=None, pos=1, row_no=0, server=1):
    return json.dumps({"schema": {"type": "struct"}, "payload": {
        "before": before, "after": after, "op": op, "ts_ms": 1, "transaction": None,
        "source": {"ts_ms": 1, "server_id": server, "file": "log.000001", "pos": pos, "row": row_no}}})


def messages(spark, values):
    data = [(0, i, None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "partition int, offset long, value binary")


def reasons(spark, values):
    d = decode_changes(messages(spark, values))
    return [r["reason"] for r in d.orderBy("offset").collect()]


def test_validation_reasons_in_order(spark):
    values = [
        None,                                              # tombstone
        msg("c", row(1))[:60],                             # truncated JSON
        msg("c", row(2, kph="--")),                        # text in kph
        json.dumps({"schema": None, "heartbeat": 1}),      # no payload
        json.dumps({"payload": None}),                     # null payload
        msg("t"),                                          # unknown op
        msg("c", row(None)),                               # null key
        msg("c", row(3, lat=None)),                        # required column null
        msg("c", row(4, directionId="x" * 41)),            # 41 characters
        msg("c", row(5, directionId="é" * 40)),            # 40 characters, more bytes
        msg("c", dict(row(6), occupancy="FULL")),          # unknown extra field
        msg("d", None, row(7)),                            # delete: the before image is checked
        msg("d", None, None),                              # delete without an image
    ]
    assert reasons(spark, values) == [
        "tombstone", "malformed", "malformed", "no_payload", "no_payload", "unknown_op", "null_key",
        "not_null", "too_long", "ok", "ok", "ok", "null_key"]


def test_fail_mode_raises_on_null_key(spark):
    from cdcflow.operators.decode import validate
    import pytest
    good, _ = validate(decode_changes(messages(spark, [msg("c", row(None))])), on_invalid="fail")
    with pytest.raises(Exception):
        good.collect()


def _serving(spark, rows):
    return spark.createDataFrame(rows, schemas.SERVING_SCHEMA)


def test_stratified_sample_repeatable_and_covers_every_route(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("record_id"), (F.col("id") % 7).alias("routeId"))
    df = df.unionByName(spark.createDataFrame([(99999, 42)], "record_id long, routeId long"))
    a = stratified_sample(df, "routeId", "record_id", 0.01, seed=1)
    b = stratified_sample(df, "routeId", "record_id", 0.01, seed=1)
    assert sorted(a.collect()) == sorted(b.collect())
    per = {r["routeId"]: r["count"] for r in a.groupBy("routeId").count().collect()}
    assert set(per) == set(range(7)) | {42}
    for route in range(7):
        n = 20000 // 7
        assert abs(per[route] - 0.01 * n) <= 3 * (0.0099 * n) ** 0.5 + 1


def test_components_match_brute_force(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 7), (3, 1), (9, 4)]
    got = {r["vertex"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for a, b in edges if a != b for v in (a, b)}
    assert got == want


def test_leaf_fields_walks_structs_and_arrays():
    from pyspark.sql import types as T
    s = T.StructType([T.StructField("a", T.StructType([T.StructField("b", T.LongType())])),
                      T.StructField("f", T.ArrayType(T.StructType([T.StructField("t", T.StringType())])))])
    assert leaf_fields(s) == [("a.b", "bigint"), ("f.t", "string")]


def test_distinct_messages_drops_whole_copies(spark):
    m = messages(spark, [msg("c", row(1))])
    doubled = m.unionByName(m)
    assert distinct_messages(decode_changes(doubled)).count() == 1


def test_debug_sink_shows_decoded_rows(spark, scratch):
    from cdcflow.streaming.debug import debug_sink
    from cdcflow.operators.decode import after_image
    spark.createDataFrame([(0, 0, msg("c", row(1)).encode())], "partition int, offset long, value binary") \
        .write.parquet(f"{scratch}/topic")
    stream = spark.readStream.schema("partition int, offset long, value binary").parquet(f"{scratch}/topic")
    q = debug_sink(after_image(decode_changes(stream)), format="memory", name="debug_rows")
    q.processAllAvailable()
    q.stop()
    assert [r["record_id"] for r in spark.table("debug_rows").collect()] == [1]


def test_dashboard_metrics_generic(spark):
    from cdcflow.operators.dashboard import dashboard_metrics
    df = spark.createDataFrame([(1, "2024-03-01 10:05:00", 10), (1, "2024-03-01 10:50:00", 20),
                                (2, None, 5)], "routeId int, t string, kph int").withColumn(
        "event_time", F.to_timestamp("t"))
    out = dashboard_metrics(df, ["routeId"], "hour", {"n": F.count(F.lit(1)), "avg": F.avg("kph")}).collect()
    assert [(r["routeId"], r["n"], r["avg"]) for r in out] == [(1, 2, 15.0)]


def test_components_of_a_long_chain(spark):
    # A path 0-1-2-...-199 shuffled: one component, found without a round limit.
    n = 200
    edges = spark.range(0, n - 1).select(((F.col("id") * 37) % (n - 1)).alias("k")).select(
        F.col("k").alias("src"), (F.col("k") + 1).alias("dst"))
    comp = connected_components(edges).collect()
    assert len(comp) == n and {r["component"] for r in comp} == {0}


def test_components_of_a_chain_in_no_order_take_few_rounds(spark, monkeypatch):
    from cdcflow.operators import graph
    written, checkpoint = [], graph.reliable_checkpoint
    monkeypatch.setattr(graph, "reliable_checkpoint", lambda df: written.append(1) or checkpoint(df))
    # A path whose vertices are numbered without regard to their place on it.
    n = 503
    names = [i * i * i % n for i in range(n)]
    comp = connected_components(spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")).collect()
    assert len(comp) == n and {r["component"] for r in comp} == {0}
    assert len(written) <= 20


def test_inferred_schema_types_leader_as_text_until_conformed(spark):
    from cdcflow.operators.decode import after_image, conform, parse_envelope
    from cdcflow.sources.schema_infer import infer_schema
    # Made-up sample: the leader is null, so inference types it as a string.
    sample = spark.createDataFrame([(msg("c", row(1)),)], "body string")
    inferred = infer_schema(spark, sample)
    assert inferred["payload"].dataType["after"].dataType["leadingVehicleId"].dataType.simpleString() == "string"
    live = messages(spark, [msg("c", row(2, leadingVehicleId=77))])
    parsed = parse_envelope(live, inferred).select(F.col("env.payload.after").alias("after"))
    raw = parsed.select("after.leadingVehicleId").first()[0]
    assert raw == "77"
    typed = conform(parsed.select("after.*"))
    assert typed.schema["leadingvehicleid"].dataType.simpleString() == "int"
    assert typed.select("leadingvehicleid").first()[0] == 77


def test_numbering_ranking_sorting_and_preview(spark):
    from cdcflow.operators.dedup import deduplicate, first_ranked, number_rows, precombine, preview, sort_by_key
    from cdcflow.operators.decode import message_text
    df = spark.createDataFrame([(3, 1, "a"), (3, 2, "b"), (1, None, "c"), (2, 5, "d"), (1, 4, "e")],
                               "k int, t int, v string")
    ranked = first_ranked(number_rows(df, "k", [F.col("t").desc_nulls_last()]))
    assert sorted((r["k"], r["v"]) for r in ranked.collect()) == [(1, "e"), (2, "d"), (3, "b")]
    assert [(r["k"], r["v"]) for r in precombine(df, "k", ["t"], ["v"]).orderBy("k").collect()] == \
        [(1, "e"), (2, "d"), (3, "b")]
    out = deduplicate(df, "k", order_by=[F.col("t")]).collect()
    assert [(r["k"], r["v"], r["dedup"]) for r in out] == [(1, "e", 1), (2, "d", 1), (3, "b", 1)]
    assert [r["k"] for r in sort_by_key(df, "k").collect()] == [1, 1, 2, 3, 3]
    assert [r["v"] for r in preview(df, 2, ["k", "v"]).collect()] == ["c", "e"]
    raw = spark.createDataFrame([(0, 1, b"{}", b"k")], "partition int, offset long, value binary, key binary")
    assert message_text(raw).columns == ["partition", "offset", "value"]


def test_schema_inferred_from_sample_files(spark, scratch):
    from cdcflow.sources.schema_infer import infer_schema
    import os
    folder = scratch.replace("file:", "")
    os.makedirs(f"{folder}/samples", exist_ok=True)
    # Made-up sample messages, one pretty-printed document per file.
    for i, body in enumerate([msg("c", row(1)), msg("u", row(1, leadingVehicleId=3), row(1))]):
        with open(f"{folder}/samples/m{i}.json", "w") as f:
            f.write(json.dumps(json.loads(body), indent=2))
    s = infer_schema(spark, f"{folder}/samples")
    after = s["payload"].dataType["after"].dataType
    assert after["leadingVehicleId"].dataType.simpleString() == "bigint"
    assert after["kph"].dataType.simpleString() == "bigint"
