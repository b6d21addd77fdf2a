"""Neighbours, mixing, shards and conversations."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm import bpe, mixing, neighbors, quotes, ring, token_shards
from cohortlens.llm.permutation import permute
from tests.llm.rows import WORDS, documents, empty, prose


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 100, 1025):
        assert sorted(permute(np.arange(n), n, key=5)) == list(range(n))
    assert list(permute(np.arange(100), 100, 5)) != list(permute(np.arange(100), 100, 6))


def test_neighbors_match_brute_force(spark):
    x = (10 * np.random.default_rng(0).normal(size=(600, 8))).round()  # whole numbers have exact products
    x[100:140] = x[100]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [None] * 8), (1060, [float("nan")] * 8), (None, [1.0] * 8), (1080, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd + [(3, x[3].tolist())]
    got = neighbors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=20)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 600, 20))
    for query, ids in found.items():
        score = np.einsum("ij,j->i", x, x[query])
        score[query] = -np.inf
        assert ids == np.lexsort((np.arange(600), -score))[:20].tolist()
    assert neighbors.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.col("vec_id") == 0).count() == 0


@empty
def test_mix_respects_targets(spark, texts):
    docs = documents(spark, texts and texts + [prose(i, 200) for i in range(8)], extra=True)
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.taken <= 2 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    for (_, target), words in taken.items():
        assert abs(words - target) <= mixing.BLOCK
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mix.select("text").collect()) == sum(taken.values())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(docs).collect()))


def test_mixed_texts_are_unbroken_runs_that_the_shards_drew(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD", 20)
    texts = [" ".join(f"w{i}_{j}" for j in range(40 + 150 * (i % 7))) for i in range(60)]
    rows = documents(spark, texts)
    # one doc_id for two texts, and rows without one
    docs = rows.withColumn("doc_id", F.when(F.col("doc_id") < 5, F.lit(None)).when(F.col("doc_id") < 9, F.lit(5)).otherwise(F.col("doc_id")).cast("long"))
    got = mixing.in_shards(docs).collect()
    whole = {r.text: r for r in docs.collect()}
    used, words_of = Counter(), Counter()
    for r in got:
        source = next(text for text in whole if text.startswith(r.text.split("_")[0] + "_"))
        assert r.text in source and whole[source].doc_id == r.doc_id
        used.update(r.text.split())
        words_of[r.output_shard, r.source] += len(r.text.split())
    assert max(used.values()) <= 2
    # brute force: the words of the blocks that each shard drew
    counts = mixing.word_counts(docs.select(F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text"))).alias("doc_id"), "source", "text"))
    plan = mixing.plan_sources(counts)
    expected = Counter()
    for d in mixing.draws(spark, plan, 7).collect():
        source = plan[d.number]
        expected[d.shard, source.name] += min(mixing.BLOCK, source.size - d.block * mixing.BLOCK)
    assert words_of == expected and len({shard for shard, _ in expected}) > 3


def test_targets_share_the_excess():
    assert mixing.targets([100, 100, 0], [3, 1, 2], 300, 2) == [200.0, 100.0, 0.0]


@empty
def test_ring_balances_rows(spark, texts):
    docs = documents(spark, texts and texts * 9, extra=True)
    rows = ring.shard_report(docs).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert not rows or max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_ring_moves_few_rows_when_it_grows(spark):
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    before, after = (ring.assign_shards(ids, n, slack=0.25).withColumnRenamed("shard", f"of_{n}").drop("slot") for n in (8, 9))
    moved = before.join(after, "doc_id").filter("of_8 != of_9").count()
    assert moved < 0.25 * 5000


def test_token_shards_read_back_in_order(spark, tmp_path):
    texts = [prose(i, 9) for i in range(30)] + [None, ""]
    path = str(tmp_path)
    index = {r.slot: r for r in token_shards.write_shards(documents(spark, texts), path, length=32, per_shard=50).collect()}
    assert sorted(index) == list(range(len(index)))
    every = list(token_shards.read_sequences(path, 0, len(index) + 5, length=32, per_shard=50))
    assert len(every) == len(index)
    resumed = list(token_shards.read_sequences(path, 49, 3, length=32, per_shard=50))
    assert all((a == b).all() for a, b in zip(resumed, every[49:52])) and len(resumed) == 3
    # brute force: every document's ids and an end token, cut where partitions and sequences end
    end, ids = 49407, {r.doc_id: [*r.ids, 49407] for r in bpe.encode(documents(spark, texts)).collect()}
    records = []
    for part in documents(spark, texts).select("doc_id").rdd.glom().collect():
        stream = [token for row in part for token in ids[row.doc_id]]
        records += [stream[i : i + 32] + [end] * (32 - len(stream[i : i + 32])) for i in range(0, len(stream), 32)]
    assert sorted(map(tuple, records)) == sorted(tuple(r.tolist()) for r in every)
    assert sum(r.n_tokens for r in index.values()) == sum(map(len, ids.values()))
    assert token_shards.write_shards(documents(spark, []), str(tmp_path / "none")).count() == 0


def test_replies_link_to_what_they_quote(spark):
    # an invented mail exchange; "Hello" opens two conversations
    mail = [
        (1, 10, "Hello\nWhere is the report?"),
        (2, 20, "> Hello\n> Where is the report?\nOn the shelf."),
        (3, 30, "Hello"),
        (4, 40, "> hello!\nGood morning."),
        (5, 50, "> > Where is the report?\n> On the shelf.\nThanks."),
        (6, 60, "> never written\nLost."),
        (7, 70, None),
        (8, None, "> Hello"),
        (9, 90, ""),
    ]
    rows = spark.createDataFrame(mail + mail[:2], "message_id long, sent long, text string")
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in quotes.conversations(rows).collect()}
    assert got == {
        1: (1, 0, None, "Hello\nWhere is the report?"),
        2: (1, 1, 1, "On the shelf."),
        3: (3, 0, None, "Hello"),
        4: (3, 1, 3, "Good morning."),
        5: (1, 2, 2, "Thanks."),
        6: (6, 0, None, "Lost."),
        7: (7, 0, None, None),
        8: (8, 0, None, ""),
        9: (9, 0, None, ""),
    }
    assert quotes.conversations(rows.limit(0)).count() == 0


def test_rewrapped_quotes_find_their_message(spark):
    # an invented exchange: quotes wrapped at other widths, lines taken from a list, and columns named like the result's
    first = "The harbour train leaves at nine. Please bring the blue folder, the long\nmap and both keys! We meet\nat the gate.\n\nrope\nlamp\nspare batteries"
    mail = [
        (1, 10, first, 7),
        (2, 20, "Something else entirely. It has two sentences.", 7),
        (3, 30, "> The harbour train leaves\n> at nine. Please bring the blue folder,\n> the long map and\n> both keys!\nI have them.", 7),
        (4, 40, "> rope\n> lamp\nNo lamp here.", 7),
        (5, 50, ">> Please bring the blue\n>> folder, the long map and both keys!\n> I have\n> them.\nGood.", 7),
    ]
    rows = spark.createDataFrame(mail, "message_id long, sent long, text string, parent_id int").withColumns({"depth": F.lit("x"), "up": F.lit("y")})
    got = quotes.conversations(rows)
    assert got.columns == ["conversation_id", "depth", "parent_id", "message_id", "sent", "text", "up"]
    assert {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.up) for r in got.collect()} == {
        1: (1, 0, None, "y"), 2: (2, 0, None, "y"), 3: (1, 1, 1, "y"), 4: (1, 1, 1, "y"), 5: (1, 2, 3, "y")
    }


def plain_parents(mail):
    """The latest earlier message that wrote most of the least deeply quoted text, looked up one pair at a time."""
    plain = lambda text: re.sub(r"[\s!-/:-@\[-`{-~]+", "", text.lower())
    found = {}
    for n, _, text in mail:
        votes = Counter()
        for line in {x for x in text.split("\n") if x.startswith(">")}:
            marks = len(line) - len(line.lstrip(">"))
            owners = [(sent, m) for m, sent, other in mail if m < n and plain(line) in {plain(x) for x in other.split("\n") if not x.startswith(">")}]
            if owners and plain(line):
                votes[-marks, max(owners)] += len(plain(line))
        if votes:
            found[n] = max((level, chars, owner) for (level, owner), chars in votes.items())[2][1]
    return found


def test_parents_match_plain_python(spark):
    # made-up messages of one-line sentences, a few of which many messages write
    draw, mail = random.Random(5), []
    for n in range(1, 120):
        own = [f"{WORDS[draw.randrange(12)]} {WORDS[draw.randrange(64)]}." for _ in range(3)]
        quoted = [">" + x for x in (draw.choice(mail)[2].split("\n") if n > 1 else [])]
        mail.append((n, n, "\n\n".join(dict.fromkeys([x for x in quoted if x != ">"] + own))))
    got = {r.message_id: r.parent_id for r in quotes.parents(spark.createDataFrame(mail, "message_id long, sent long, text string")).collect()}
    assert got == plain_parents(mail)
