"""Whitening, drawing by likeness to a target and the search for benchmark text,
against plain versions of what they compute, on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecraft.llm import decontamination, importance, whitening

CLASHING = "_row string, _text string, _found string, row string, id string, x string, found string, place string, _range string, _tie string"
NAMES = [c.split()[0] for c in CLASHING.split(", ")]
SAME = ["kept"] * len(NAMES)


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def random_text(rng, n, size=40):
    return "".join(rng.choice(["Wort", "é", "a", "B7", "漢字", "x"]) + str(rng.randrange(size)) + rng.choice([" ", "  ", ", ", "\n", "_"]) for _ in range(n))


def check_kept(frame):
    assert all((frame[c] == "kept").all() for c in NAMES)


@pytest.mark.parametrize("at_once", [500_000, 40])
def test_benchmark_passages_match_brute_force(spark, at_once):
    rng = random.Random(at_once)
    items = [(i, random_text(rng, rng.randint(1, 25))) for i in range(20)]
    items += [(20, None), (21, "..!"), (None, random_text(rng, 12)), items[3], (22, items[3][1]), (23, "Same same same same same same same same same same same same")]
    texts = [random_text(rng, rng.randint(0, 50)) for _ in range(60)]
    for i in range(40):
        words = plain_words(rng.choice(items)[1])
        start = rng.randint(0, 5)
        texts[i] += " " + " - ".join(words[start : start + rng.choice([8, 10, 14, 30])]).replace("x", "X") + " " + texts[i + 1]
    texts += [None, "", "same " * 9, "same " * 11, random_text(rng, 20_000) + items[0][1]]
    rows = [(i, t, 5, *SAME) for i, t in enumerate(texts)]
    rows += [rows[4], (None, texts[5], 5, *SAME)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, n_words int, {CLASHING}")
    bench = spark.createDataFrame(items, "item_id long, text string")

    windows = {}
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    want = Counter()
    for doc_id, text, *_ in rows:
        words, hit, found = plain_words(text), set(), set()
        for size in range(1, 11):
            for i in range(len(words) - size + 1):
                if (owners := windows.get(tuple(words[i : i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    found |= owners
        want[doc_id, text, len(words), len(hit), tuple(sorted(str(i) for i in found if i is not None))] += 1
    out = decontamination.mark_benchmark_text(docs, "text", bench, "item_id", "text", at_once=at_once)
    frame = out.toPandas()
    check_kept(frame)
    got = Counter((r["doc_id"], r["text"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in out.collect())
    assert got == want and sum(1 for k in want if k[3]) >= 8


def test_benchmark_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in decontamination.mark_benchmark_text(docs, "text", items, "item_id", "text").collect()] == [0]
    assert decontamination.mark_benchmark_text(docs.limit(0), "text", items, "item_id", "text").count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_drawing_matches_plain_counts(spark, longest, monkeypatch):
    monkeypatch.setattr(importance, "HEAD_TERMS", 30)  # so that there is a tail
    rng = random.Random(longest)
    texts = [random_text(rng, rng.randint(0, 60), 60) for _ in range(150)] + [None, "", "same " * 5000]
    rows = [(i, t, "old", *SAME) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[7], "old", *SAME)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, rank string, {CLASHING}")
    target = [random_text(rng, 30, 9) for _ in range(12)] + [None]

    def features(text):
        words = plain_words(text)
        runs = [*words, *(map(" ".join, zip(words, words[1:], strict=False)) if longest == 2 else ())]
        return len(words), [crc32(r.encode()) % 500 for r in runs]

    corpus, wanted = Counter(), Counter()
    for r in rows:
        corpus.update(features(r[1])[1])
    for t in target:
        wanted.update(features(t)[1])
    s_all, t_all = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 500) / ((corpus[b] + 1) * (t_all + 500)))) for b in range(500)}
    want = []
    for doc_id, text, *_ in rows:
        n, found = features(text)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= 20])
    best = sorted((r for r in want if r[4]), key=lambda r: (-r[3], r[0] or -1))
    out = importance.draw_like_target(
        docs, spark.createDataFrame([(t,) for t in target], "t string"), "doc_id", "text", "t", percent=30, longest=longest, buckets=500
    )
    frame = out.toPandas()
    check_kept(frame)
    got = out.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(tuple(r[:4]) for r in want)
    chosen = sorted((r["rank"], r["doc_id"], r["score"]) for r in got if r["rank"] is not None)
    assert chosen == [(i + 1, r[0], r[3]) for i, r in enumerate(best[: len(best) * 30 // 100])]
    texts_drawn = importance.drawn(docs.drop("rank").dropDuplicates(["doc_id"]), out, "doc_id").collect()
    assert {r["doc_id"]: r["text"] for r in texts_drawn} == {i: texts[i] for _, i, _ in chosen if i is not None}
    empty = importance.draw_like_target(docs.limit(0), spark.createDataFrame([], "t string"), "doc_id", "text", "t")
    assert empty.count() == 0


def test_adding_vectors_one_by_one_gives_their_spectrum():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-50, 50, (300, 9)) + 1_000_000
    vectors[:, 8] = vectors[:, 7]  # a direction without variance
    vectors[50:150] = vectors[0]
    halves = [whitening.Spectrum.empty(9) for _ in range(2)]
    for i, x in enumerate(vectors):
        halves[i % 2].include(1, x, 9)
    halves[0].merge(halves[1], 9)
    apart = vectors - vectors.mean(axis=0)
    rebuilt = (halves[0].basis * halves[0].values) @ halves[0].basis.T
    assert np.allclose(rebuilt, apart.T @ apart, rtol=1e-11, atol=1e-6)
    turned = halves[0].basis.T @ halves[0].basis
    assert np.allclose(turned, np.eye(len(turned)), atol=1e-12)


@pytest.mark.parametrize(("rank", "components"), [(64, 12), (8, 3)])
def test_whitening_matches_the_exact_covariance(spark, rank, components, monkeypatch):
    monkeypatch.setattr(whitening, "CHUNK_ROWS", 20)  # so that many spectra are merged
    rng = np.random.default_rng(rank)
    exact = np.floor(rng.standard_normal((500, 12)) * 2.0 ** np.arange(12)).astype(np.int64) + 1_000_000
    exact[100:200] = exact[7]
    rows = [(i, x.tolist(), -1, *SAME) for i, x in enumerate(exact)]
    odd = [(900, None, -1, *SAME), (901, [None] * 12, -1, *SAME), (902, [1, 2], -1, *SAME), (903, [], -1, *SAME)]
    df = spark.createDataFrame(rows + odd, f"vec_id long, v array<long>, n int, {CLASHING}")
    frame = whitening.whiten(df, "v", components, rank).toPandas().sort_values("vec_id")
    check_kept(frame)
    assert list(frame["vec_id"]) == list(range(500)) and (frame["n"] == 500).all()
    apart = 500 * exact - exact.sum(axis=0)
    assert (frame["deviation"] == (apart**2).sum(axis=1)).all()
    covariance = (apart / 500).T @ (apart / 500) / 500
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    got, want = np.stack(frame["whitened"]), (apart / 500) @ vectors / np.sqrt(values)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(frame["explained"].iloc[0], values / np.trace(covariance), rtol=1e-10)
    # double precision, times how much more the first component varies than the last
    assert frame["identity_error"].max() < np.finfo(float).eps * len(exact[0]) * values[0] / values[-1]


def test_whitening_of_odd_tables(spark):
    rows = [(1, [3.0, float("nan")]), (2, [1.5, 2.5]), (3, [1.5, 2.5]), (4, None)]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", whitening.whole_numbers(F.col("e"), 2).alias("v"))
    same = whitening.whiten(df, "v").orderBy("vec_id").collect()  # no variance, so no components
    assert [(r["vec_id"], r["v"], r["n"], r["deviation"], r["whitened"]) for r in same] == [(i, [3, 5], 2, 0, []) for i in (2, 3)]
    assert whitening.whiten(df.limit(0), "v").count() == 0
