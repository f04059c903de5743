"""Line deduplication, word search and conversation repair, each against a plain version.

All texts, messages and benchmark items are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pytest

from cdcflow.llm import conversations, lexical, lines

LONG = "\n".join(f"line {i % 700} of a very long text" for i in range(40_000))


def test_repeated_lines_stay_in_the_last_document_only(spark):
    notice = "All content is provided as it is."
    texts = [None, "", "\n\n", f"one\n {notice}\t\ntwo", notice.upper(), f"{notice}\n{notice}", "short\nshort", "short",
             "short", "Ünïcode lines count by letters", "ÜNïcode lines count by letters", LONG, LONG, LONG, notice]
    rows = [(i, t, "x", 5, "r") for i, t in enumerate(texts)] + [(None, LONG, "x", 5, "r"), (14, notice, "x", 5, "r")]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string, n_lines int, row string")
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    expected = []
    for i, text, *_ in rows:
        all_lines = (text or "").split("\n")
        kept = [line for line in all_lines if len(key(line)) < 20 or len(holders[key(line)]) < 3
                or max(holders[key(line)]) == (-1 if i is None else i)]
        expected.append((i, "\n".join(kept), "x", len(all_lines), "r", len(all_lines) - len(kept)))
    found = lines.drop_repeated_lines(df)
    assert found.columns == ["doc_id", "text", "id", "n_lines", "row", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert lines.drop_repeated_lines(df.limit(0)).count() == 0


def plain_ranking(documents, items, k):
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                  re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(key, Counter(cut(text))) for key, text in documents]
    counts = [(key, c, sum(c.values())) for key, c in counts if c]
    n_all, length = len(counts), sum(n for *_, n in counts)
    df = Counter(term for _, c, _ in counts for term in c)
    out = {}
    for item, text in items:
        scored = []
        for key, c, n in counts:
            m = 100 - 75 + (75 * n * n_all) // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in cut(text) if c[t])
            scored.append((-score, key is not None, key))
        out |= {(item, rank): (key, -score) for rank, (score, _, key) in enumerate(sorted(scored)[:k], 1) if score < 0}
    return out


@pytest.mark.parametrize("entries", [lexical.RUN_ENTRIES, 300])
def test_ranking_equals_scoring_everything(spark, monkeypatch, entries):
    monkeypatch.setattr(lexical, "RUN_ENTRIES", entries)
    monkeypatch.setattr(lexical, "FIRST_READ", 2)
    monkeypatch.setattr(lexical, "BLOCK_QUERIES", 7)
    pick = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "数学", "x9"]
    text = lambda n: " ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    documents = [(i, text(pick.randrange(1, 60))) for i in range(300)]
    documents += [(1000 + i, documents[5][1]) for i in range(30)]  # copies tie
    documents += [(None, documents[5][1]), (2000, None), (2001, ""), (2002, "- !"), (2003, text(30_000)), (7, documents[7][1])]
    items = [(i, text(pick.randrange(1, 25))) for i in range(15)] + [(50, documents[5][1]), (51, None), (52, "unknown"), (53, "!")]
    df = spark.createDataFrame([(*d, "s") for d in documents], "doc_id long, text string, key string").repartition(3)
    queries = spark.createDataFrame(items + items[:3], "item_id long, text string")
    found = lexical.rank_documents(df, queries).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == plain_ranking(documents, items, 10)
    assert len(found) == len({(r.item_id, r["rank"]) for r in found})
    assert lexical.rank_documents(df.limit(0), queries).count() == lexical.rank_documents(df, queries.limit(0)).count() == 0


def plain_repair(rows):
    """The cheapest edits of one conversation by trying all: (cost, letters, repaired messages)."""
    spaces, seen, faults = " \t\n\x0b\f\r", set(), []
    for role, text in rows:
        bare = (text or "").strip(spaces)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def best(at, before, inserted):
        options = []
        if at == len(rows) and before in ("", "a"):
            options.append((0, "", ()))
        if inserted < 3:
            new = "a" if before == "u" else "u"
            cost, letters, made = best(at, new, inserted + 1)
            options.append((cost + 2, "I" + letters, ((new, None), *made)))
        if at < len(rows):
            cost, letters, made = best(at + 1, before, 0)
            options.append((cost + 3, "D" + letters, made))
            if faults[at] not in ("blank", "duplicate"):
                for letter, edit, price in [((rows[at][0] or " ")[0], "K", 0), ("u", "R", 2), ("a", "R", 2)]:
                    if letter in follows[before]:
                        cost, letters, made = best(at + 1, letter, 0)
                        options.append((cost + price + (faults[at] == "truncated"), edit + letters, ((letter if edit == "R" else None, at), *made)))
        return min(options, key=lambda o: o[:2]) if options else (10**9, "", ())

    cost, letters, made = best(0, "", 0)
    names = {"u": "user", "a": "assistant"}
    repaired = [(names[new] if new else rows[at][0], "" if at is None else rows[at][1]) for new, at in made]
    return faults, cost, letters, repaired


@pytest.mark.parametrize("chunk_rows", [None, 5])
def test_repair_finds_the_cheapest_edits(spark, chunk_rows):
    pick = random.Random(4)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Why?", "I think that", "", None, " \n", "Fine. "]
    rows, expected = [], {}
    sizes = [*[pick.randrange(1, 9) for _ in range(150)], 120]
    for conv, size in enumerate(sizes):
        said = [(pick.choices(roles, [9, 9, 2, 1, 1, 1])[0], pick.choice(texts) if pick.random() < 0.4 else f"Message {pick.random()}.")
                for _ in range(size)]
        turns = sorted(pick.sample(range(size + 3), size))
        turns[0] = None if conv % 9 == 0 else turns[0]
        conv = None if conv == 3 else conv
        rows += [(conv, turn, role, text, "x") for turn, (role, text) in zip(turns, said)]
        known = [t for t in turns if t is not None]
        initials = [(role or " ")[:1] for role, _ in said]
        faults, cost, letters, repaired = plain_repair(said)
        expected[conv] = (
            conv, max(known) - min(known) + 1 - len(known) if known else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest())
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edit string").coalesce(1)
    fixed = conversations.repair(df, chunk_rows=chunk_rows).cache()
    found = {r.conv_id: tuple(r) for r in conversations.summarise(fixed).collect()}
    assert found == expected
    order = fixed.where("row.conv_id = 150 and edit != 'D'").orderBy("position", "part").collect()
    assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in order))
    assert fixed.where("edit != 'I'").select("row.*").exceptAll(df).count() == 0
    assert conversations.summarise(conversations.repair(df.limit(0))).count() == 0
