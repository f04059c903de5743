"""Operators on texts, each against a plain version on small made-up rows."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdcflow.llm import bpe, licences, pii, quality, secrets, simhash, spans

SCHEMA = "doc_id long, text string, source string, row string, _text string"
LONG = "lorem ipsum dolor " * 8000


def frame(spark, texts, source="s"):
    """Rows of made-up text, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, source, "r", "t") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TEXTS = [None, "", " ", "It's  a test, isn't it?\n\n  Yes.", "aaaaaaaaaaaaaaa aaa", "naïve café — 数学 😀😀",
         "<|endoftext|>x <|endoftext|>", "\x00\x1c\x85\xa0y", "z" * 5000, LONG, "It's  a test, isn't it?\n\n  Yes."]


def test_bpe_equals_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_file(vocabulary)
    rows = bpe.decode(bpe.encode(frame(spark, TEXTS), vocabulary), vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.token_ids == theirs.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert bpe.encode(frame(spark, TEXTS).limit(0), vocabulary).count() == 0


def test_decoding_needs_little_memory(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = bpe.PrefixEncoder(file.read())
    ids = np.frombuffer(encoder.encode(LONG), np.int32)
    ids, ends = np.tile(ids, 60), np.repeat(np.arange(61) * len(ids), 2)  # every other text is empty
    tracemalloc.start()
    texts = encoder.decode(ids, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.to_pylist() == ["", "", *["", LONG][::-1] * 60]
    assert peak < 2.5 * texts.nbytes + 200 * bpe.DECODED_IDS


def test_quality_learns_repetition_and_scores_any_text(spark):
    words = "cat dog tree house car river road mill barn old near saw bird cloud stone field".split()
    pick = random.Random(1)
    good = [" ".join(pick.choices(words, k=20)) for _ in range(300)]
    bad = [" ".join([pick.choice(words)] * 20) for _ in range(300)]
    texts = good + bad
    documents = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i < len(good))) for i in range(len(texts))] + [(999, 1), (0, None)],
                                   "doc_id long, quality int")
    model = quality.fit(documents, labels.where("doc_id % 3 != 0"))
    scored = quality.score(documents, model).where("doc_id % 3 = 0").collect()
    assert all((r.score > 0.5) == (r.doc_id < len(good)) for r in scored)
    odd = quality.score(frame(spark, [None, "", LONG]), model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and odd[0].score == odd[1].score


def test_quality_does_not_depend_on_neighbouring_texts():
    model = quality.train(["good text here", "bad bad bad bad"], [1, 0])
    together = quality.log_odds(["one text", None, "another"], model)
    assert together.tolist() == pytest.approx([quality.log_odds([t], model)[0] for t in ["one text", None, "another"]])


def plain_groups(prints, bits):
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits:
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("bits", [0, 1, 4, 5])
def test_near_duplicates_equal_all_pairs(spark, bits):
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:-1] + ["x"]), " ".join(["y", *words[1:-1], "x"]),
             None, "", "one", "ONE", "two three", *[" ".join(words[:n]) for n in range(40, 60)]]
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    rows = simhash.near_duplicates(frame(spark, texts), max_bits=bits).collect()
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(prints, bits)
    kept = simhash.drop_near_duplicates(frame(spark, texts), max_bits=bits).collect()
    assert {r.doc_id for r in kept} == set(plain_groups(prints, bits).values())


def test_near_duplicates_without_a_key_of_their_own(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e"), (2, "something else"), (None, "a b c d e"), (None, "third text"), (None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert set(map(tuple, kept)) == {rows[0], rows[2], rows[4], rows[5]} and len(kept) == 4


def test_one_of_fully_repeated_rows_stays(spark):
    rows = [(1, "a b c d e")] * 3 + [(None, "some other text")] * 3 + [(2, "third text")] * 2 + [(2, "a b c d e")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c d e"), (2, "third text"), (None, "some other text")]


def test_links_connect_a_large_group(spark):
    flips = [0] + [1 << a | 1 << b for a in range(64) for b in range(a)]
    signed = [x - (1 << 64) if x >> 63 else x for x in flips]
    links = simhash.links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 4).collect()
    index = {x: i for i, x in enumerate(signed)}
    import numpy as np
    root = simhash.roots(len(flips), np.array([index[r.src] for r in links]), np.array([index[r.dst] for r in links]))
    assert set(root) == {0}


def test_personal_data_by_form(spark):
    # Addresses, numbers and cards made up for this test.
    text = "é a@b.co, _x@d.ef.g 10.0.0.1 300.1.1.1 / 4111 1111 1111 1111 / 4111111111111112 +1 (555) 010-9999 +12"
    row = pii.find_personal_data(frame(spark, [text]), keep=["doc_id"]).first()
    assert [text[s.start:s.end] for s in row.found] == ["a@b.co", "_x@d.ef.g", "10.0.0.1", "4111 1111 1111 1111",
                                                        "+1 (555) 010-9999"]


def test_texts_with_a_match_have_its_sign(spark):
    # Texts made up for the test, of characters that matter to the patterns.
    pick = random.Random(5)
    texts = ["".join(pick.choices("12345@@a.-_ (é%\n\u00a0", k=pick.randrange(30))) for _ in range(5000)] + [
        None, "", "@", "@a@b.c", "a@b.c", "_@_", "12345", "1-2-3-4-5", "(1) 23", "555 010", "a@b.c@d.e", "１２３４５"]
    text = F.coalesce("text", F.lit(""))
    for pattern, sign in ((pii.EMAIL, pii.EMAIL_SIGN), (pii.LIKELY, pii.LIKELY_SIGN), (pii.GROUPS, pii.GROUPS_SIGN)):
        found = frame(spark, texts).select(spans.find(text, 0, pattern).alias("all"), spans.find(text, 0, pattern, sign).alias("quick"))
        counts = found.select(F.count_if(F.size("all") > 0), F.count_if(~F.col("all").eqNullSafe(F.col("quick")))).first()
        assert counts[0] > 50 and counts[1] == 0


def test_context_reveals_unusual_identifiers(spark):
    # Phone numbers made up for this test; the last has no country code.
    texts = [f"please call me {n}" for n in ("+1 555 010 1000", "+1 555 010 1001", "+1 555 010 1002", "+1 555 010 1003",
                                             "+1 555 010 1004", "+1 555 010 1005", "+1 555 010 1006", "555-010-1007")]
    texts += ["part number 555-010-1007", "order number 7000-1234", None, ""]
    rows = {r.doc_id: r for r in pii.find_personal_data(frame(spark, texts), keep=["doc_id"]).collect()}
    assert [s.value for s in rows[7].added] == ["555-010-1007"] and not rows[7].found
    assert [s.value for s in rows[8].added] == ["555-010-1007"]
    assert not rows[9].added and not rows[10].found and len(rows) == len(texts)


def test_context_reveals_numbers_in_groups(spark):
    # Phone numbers made up for this test.
    texts = [f"please call me +1 555 010 100{i}" for i in range(9)] + [f"Phone: +1 555 010 200{i}" for i in range(9)]
    texts += ["do call me 555 010-1007, thanks", "call me (555) 010-1007.", "Phone: 555-010-1008", "room 12 34 567 only"]
    rows = {r.doc_id: r for r in pii.find_personal_data(frame(spark, texts), keep=["doc_id"]).collect()}
    assert [[s.value for s in rows[i].added] for i in range(18, 22)] == [["555 010-1007"], ["(555) 010-1007"],
                                                                         ["555-010-1008"], []]


def test_masking_leaves_other_text_alone(spark):
    # Addresses made up for this test; the third row overlaps two kinds.
    texts = ["write to a@b.co or c@d.ef!", "nothing here", "x +4111111111111111 y", None, "", "write to a@b.co or c@d.ef!"]
    rows = pii.mask_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows][:2] == ["write to [EMAIL] or [EMAIL]!", "nothing here"]
    assert not re.search("[0-9]", rows[2].text) and rows[2].text[-2:] == " y"
    assert [r.text for r in rows][3:] == [None, "", "write to [EMAIL] or [EMAIL]!"]
    unnamed = pii.mask_personal_data(frame(spark, texts[:1]).withColumn("doc_id", F.lit(None).cast("long")))
    assert unnamed.first().text == "write to [EMAIL] or [EMAIL]!"


def test_secrets_by_owner(spark):
    # Credentials made up for this test.
    shared, own = "password = examplepass123", "api_key: 'q8Zk2LmN4pRs'"
    rows = [(i, shared, f"owner{i}") for i in range(5)] + [(10, own, "a"), (11, "see q8Zk2LmN4pRs there", "a"), (12, None, None)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by_id = {r.doc_id: r for r in found.collect()}
    assert all((by_id[i].live, by_id[i].shared) == (0, 1) for i in range(5))
    assert (by_id[10].live, by_id[10].shared) == (1, 0)
    assert [s.value for s in by_id[11].added] == ["q8Zk2LmN4pRs"]
    assert not by_id[12].found and by_id[12].live == 0


def test_secrets_in_many_repositories_are_shared(spark):
    # Credentials made up for this test.
    rows = [(i, "password = examplepass123", "hot") for i in range(30)] + [(100 + i, "token = sampletoken9", None) for i in range(5)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 35 and all((r.live, r.shared) == (0, 1) for r in found)


def test_bare_secrets_within_other_text(spark):
    # Credentials made up for this test.
    texts = ["api_key: 'q8Zk2LmN4pRs' password=hunterx", "see q8Zk2LmN4pRs.", "DB_PASS=q8Zk2LmN4pRs", "http://a.b/q8Zk2LmN4pRs/x?k=hunterx&y",
             "not q8Zk2LmN4pRsT or my-hunterx"]
    rows = {r.doc_id: r for r in secrets.find_secrets(frame(spark, texts), keep=["doc_id"]).collect()}
    assert [sorted(texts[i][s.start:s.end] for s in rows[i].added) for i in range(5)] == [
        [], ["q8Zk2LmN4pRs"], ["q8Zk2LmN4pRs"], ["hunterx", "q8Zk2LmN4pRs"], []]


def test_span_operations_equal_plain_ones(spark):
    pick = random.Random(3)

    def some():
        starts = [pick.randrange(1200) for _ in range(pick.randrange(30))]
        return [(pick.randrange(2), at, at + pick.randrange(1, 90), "v") for at in starts]

    rows = [("".join(pick.choice("aé\U0001d11e b") for _ in range(1300)), some(), some()) for _ in range(60)]
    df = spark.createDataFrame(rows, f"text string, a {spans.NONE}, b {spans.NONE}")
    out = df.select("*", spans.outside(F.col("a"), F.col("b")).alias("outside"), spans.widest(F.col("a")).alias("widest"),
                    spans.distinct(F.concat("a", "b", "a")).alias("distinct"),
                    spans.mask(F.col("text"), F.col("a"), ["x", "y"]).alias("masked")).collect()
    for row in out:
        a, b = [tuple(s) for s in row.a], [tuple(s) for s in row.b]
        assert sorted(row.outside) == sorted(s for s in a if not any(s[1] < o[2] and o[1] < s[2] for o in b))
        assert sorted(row.widest) == sorted(s for s in a if not any(
            o[1] <= s[1] and s[2] <= o[2] and o[2] - o[1] > s[2] - s[1] for o in a))
        assert [tuple(s) for s in row.distinct] == sorted({*a, *b})
        at, masked = 0, ""
        for start, end, kind in sorted((s[1], s[2], s[0]) for s in a):
            masked += row.text[at:max(at, start)] + ["[X]", "[Y]"][kind]
            at = max(at, end)
        assert row.masked == masked + row.text[at:]


def test_scans_of_a_text_with_many_matches(spark):
    # Addresses and passwords made up for this test. Comparing all pairs of 50,000 matches would take many minutes.
    many = 50_000
    text = " ".join(f"mail user{i}@example.org, secret=q{i}abcdef" for i in range(many))
    df = spark.createDataFrame([(1, "a", text)], "doc_id long, source string, text string")
    assert pii.find_personal_data(df).select(F.size("found")).first()[0] == many
    assert secrets.find_secrets(df).select(F.size("found")).first()[0] == many
    assert pii.mask_personal_data(df).first()["text"] == " ".join(
        f"mail [EMAIL], secret=q{i}abcdef" for i in range(many))


def test_spans_are_joined_in_order(spark):
    rows = frame(spark, ["b1 a2 b3", ""]).select("doc_id", F.concat(
        spans.find(F.col("text"), 0, "a."), spans.find(F.col("text"), 1, "b.")).alias("s"))
    out = rows.select(spans.joined(F.col("s"), ["a", "b"]).alias("x"), spans.joined(F.col("s"), ["a", "b"], True).alias("y"))
    assert [tuple(r) for r in out.collect()] == [("a:3:5,b:0:2,b:6:8", "b:0:2,a:3:5,b:6:8"), ("", "")]


def test_licences(spark):
    mit = licences.TEMPLATES["MIT"][-1]
    texts = ["Some code.\nLicensed under the Apache License, version 2.0", "x\n\n" + mit.replace(", ", ",\n") + "\n\ny",
             "This work is licensed under the GNU General Public License, version 2.", "a license to kill", None, "", LONG]
    rows = licences.find_licences(frame(spark, texts)).collect()
    assert {(r.doc_id, r.licence) for r in rows} == {(0, "Apache-2.0"), (1, "MIT"), (2, "GPL-2.0")}
    assert all(r.similarity == 1 for r in rows)


def test_licences_within_other_text(spark):
    texts = ["# Copyright 2024 A B\n#\n# " + licences.TEMPLATES["MIT"][-1].replace("\n", "\n# ") + "\n#\n# The notice above stays.",
             "Copyright (c) 2024 A B. All rights reserved.", "Copyright 2024 A B. Released under the MIT License.",
             "words " * 5000 + "Licensed under the BSD 2-Clause License." + " words" * 5000]
    rows = licences.find_licences(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.licence) for r in rows) == [(0, "MIT"), (1, "all-rights-reserved"), (2, "MIT"), (3, "BSD-2-Clause")]


def test_usual_licence_wordings(spark):
    bsd = " ".join([licences.BSD_CONDITIONS, licences.BSD_NAMES.replace("the copyright holder", "Some Company"), licences.BSD_WARRANTY])
    gpl = """/* This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General
 * Public License as published by the Free Software Foundation; either\n * version 2 of the License, or (at your option)
 * any later version.\n */ int main;"""
    texts = ["Licensed under the MIT License.", "x " + bsd, f"{licences.BSD_CONDITIONS} {licences.BSD_WARRANTY}", gpl]
    rows = licences.find_licences(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.licence) for r in rows) == [(0, "MIT"), (1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (3, "GPL-2.0")]


def test_bpe_ids_digest_alike_on_repeated_rows(spark, vocabulary):
    ids = bpe.encode(frame(spark, ["same text"] * 3), vocabulary).select(F.array_join("token_ids", ",")).collect()
    assert len({hashlib.sha256(r[0].encode()).hexdigest() for r in ids}) == 1
