"""Spelling variants, resampling and shards against plain Python on small tables made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from liftlog.llm import resampling, shards, spellings

SCHEMA = "doc_id bigint, text string, shard string, n int, position double"


def _documents():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(120)]
    texts += ["Ab, cD--ef\n1x\x0012  é中\tAB", "", None, "  .,", "one", "x" * 70_000, " ".join(rng.choices(words, k=20_000)), texts[0], texts[0]]
    return [*enumerate(texts), (None, "no id " * 9), (None, "no id " * 9), (5, texts[5])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, 0.5) for i, t in _documents()], SCHEMA)


def _edits(word):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    letters = "abcdé"
    return {a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters}


def test_spelling_variants_equal_a_search_of_all_edits(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abcdé", k=rng.randrange(5, 8))): int(rng.paretovariate(0.4)) % 3000 + 1 for _ in range(1500)}
    words |= {"a" * 300: 9, "a" * 299: 50, "a" * 301: 260}
    rows = [(w, n) for w, n in words.items()]
    df = spark.createDataFrame([*rows, (None, 50)], "word string, times int").select(F.explode(F.array_repeat("word", F.col("times"))).alias("word"))
    known = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: _edits(w) & known.keys() - {w} for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    form = {w: v for w, v in best.items() if known[v] >= 5 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spellings.group_spellings(df).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert any(root(w) != form[w] for w in form)
    assert spellings.group_spellings(df.where("false")).count() == 0


def test_words_are_whole_runs_of_letters(docs):
    lower = {c: c + 32 for c in range(65, 91)}
    want = Counter((i, w) for i, t in _documents() for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 2)
    assert Counter(map(tuple, spellings.document_words(docs, 2).collect())) == want


def _features(text):
    lower = {c: c + 32 for c in range(65, 91)}
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    grams = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10000 for g in grams]


def test_sample_equals_weights_computed_one_by_one(spark, docs):
    target = ["aé be cd ab", None, "", "One text, one more"]
    found = [(i, *_features(t)) for i, t in _documents()]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in _features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    want = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        want.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    eligible = sorted((r for r in want if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = len(eligible) * 10 // 100
    ranks = {id(r): k + 1 for k, r in enumerate(eligible[:drawn])}
    texts = spark.createDataFrame([(x,) for x in target], "text string")
    got = resampling.draw_like_target(docs, texts, percent=10).collect()
    assert Counter(map(tuple, got)) == Counter((*r[:4], ranks.get(id(r))) for r in want)
    assert drawn > 3
    assert resampling.draw_like_target(docs.where("false"), texts).count() == 0
    assert resampling.draw_like_target(docs, texts.where("false")).count() == len(want)


def test_shards_hold_every_row_once_in_random_order(spark, docs, tmp_path):
    for name, limit in (("many", 4000), ("one", 1 << 25)):
        shards.write_shards(docs, str(tmp_path / name), shards=7, seed=3, bucket_bytes=limit)
        rows = spark.read.parquet(str(tmp_path / name)).collect()
        assert Counter((r.doc_id, r.text, r.n, r.position) for r in rows) == Counter((i, t, 1, 0.5) for i, t in _documents())
        sizes = Counter(r.shard for r in rows)
        assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
        assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}
        order = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
        falls = sum(a > b for a, b in zip(order, order[1:]))
        assert 0.35 * len(order) < falls < 0.65 * len(order)
        shards.write_shards(docs.repartition(5), str(tmp_path / f"{name}-again"), shards=7, seed=3, bucket_bytes=limit)
        again = spark.read.parquet(str(tmp_path / f"{name}-again")).collect()
        assert {(r.doc_id, r.text, r.shard, r.slot) for r in again} == {(r.doc_id, r.text, r.shard, r.slot) for r in rows}
    shards.write_shards(docs.where("false"), str(tmp_path / "empty"))


def test_operators_leave_only_their_results_behind(spark, docs):
    from pathlib import Path

    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")) / "liftlog"
    before = set(root.iterdir())
    result = resampling.draw_like_target(docs, docs)
    (left,) = set(root.iterdir()) - before
    assert left.name.startswith("draw-like-target") and result.count() == len(_documents())
