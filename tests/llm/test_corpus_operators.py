"""The corpus operators against plain versions of what they compute, on made-up rows."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from pricecraft.llm import bpe, chat, lines, neighbours, packing, passages, phrases, quality, sharding, simhash

DOCS = "doc_id long, text string, row string, hash long"  # the last two clash with work columns
WORDS = [f"w{i}" for i in range(400)]


def words(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    long = words(rng, 30)
    texts = [words(rng, rng.randint(1, 60)) for _ in range(60)]
    texts += [texts[0], texts[0], None, None, "", " \n\t ", "é漢字 ß ÄÖ", long, long + " tail", words(rng, 20_000)]
    texts += ["\n".join([texts[3], texts[4], long])]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None)], DOCS)


def test_shards_are_minimax_and_whole(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, 1, 50, 900]), rng.choice(["a", "b", None, f"g{i}", f"g{i}"]), "old") for i in range(500)]
    df = spark.createDataFrame(rows, "id long, size long, grp string, shard string")
    out = sharding.minimax_shards(df, "id", "size", "grp", shards=7).toPandas()
    assert len(out) == 500 and out["shard"].between(0, 6).all()
    assert out.groupby("grp", dropna=False)["shard"].nunique().max() == 1
    for _, part in out.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    # the best contiguous cut of the groups in their order, by dynamic programming
    order = df.select("id", F.xxhash64("grp").alias("h")).toPandas().merge(out[["id", "size"]], on="id")
    sizes = order.assign(size=order["size"].fillna(0)).groupby("h")["size"].sum().sort_index().tolist()
    before = np.concatenate([[0], np.cumsum(sizes)])
    best = before.copy()
    for _ in range(6):
        best = np.array([min(max(best[j], before[i] - before[j]) for j in range(i + 1)) for i in range(len(before))])
    largest = out.groupby("shard")["size"].sum().max()
    assert best[-1] <= largest <= best[-1] + 900  # two groups may share an atom


def test_fingerprints_and_groups_match_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()

    def plain(text):
        parts = (text or "").encode().lower().split()
        n = min(3, len(parts))
        hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i : i + n]), 42) for i in range(len(parts) - n + 1)] if n else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    bits = {r["doc_id"]: plain(r["text"]) for r in rows}
    group = {i: i for i in bits if i is not None}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if (bits[a] ^ bits[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    out = simhash.near_groups(docs, "doc_id", "text").collect()
    assert len(out) == len(rows)
    for r in out:
        if r["doc_id"] is not None:
            assert r["fingerprint"] % (1 << 64) == bits[r["doc_id"]]
            assert r["component_id"] == group[r["doc_id"]]
    kept = simhash.keep_one_of_each_group(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_links_connect_all_fingerprints_within_reach(spark, distance, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)  # so that keys span several blocks
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    near = {centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) & (1 << 64) - 1 for _ in range(120)}
    near |= {rng.getrandbits(64) for _ in range(50)}
    signed = [(b - (1 << 64) if b >> 63 else b) for b in near]
    work = simhash.Workspace(spark, "links")
    links = simhash.fingerprint_links(spark.createDataFrame([(b,) for b in signed], "fingerprint long"), distance, work)
    roots = {r["node"]: r["root"] for r in simhash.connected(links, work).collect()}
    group = {b: b for b in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            for b in signed:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {b: roots.get(b, b) for b in signed} == group


def test_links_count_the_sign_bit_once(spark):
    rng = random.Random(63)
    pairs = set()
    for others in ([0], [31], [40], [5, 50], [32, 62]):
        low = rng.getrandbits(63)
        pairs.add((low, (low ^ sum(1 << b for b in others)) - (1 << 63)))
    work = simhash.Workspace(spark, "links")
    links = simhash.fingerprint_links(spark.createDataFrame([(b,) for pair in pairs for b in pair], "fingerprint long"), 3, work)
    assert {(max(r), min(r)) for r in links.collect() if r["a"] != r["b"]} == pairs


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((900, 32)).astype(np.float32)
    vectors[100:140] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [0.0] * 32), (1000, [float("nan")] * 32), (1050, [None, *[1.0] * 31]), (1100, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<float>")
    found = neighbours.nearest(df, "vec_id", "v", "vec_id % 50 = 0", k=5, block_rows=200).toPandas()
    exact = vectors.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1)[:, None]
    assert sorted(found["query_id"].unique()) == list(range(0, 900, 50))
    hits = 0
    for query, part in found.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -9
        best = np.lexsort((np.arange(900), -score.round(12)))[:5]
        assert sorted(part["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(part["score"], score[part["vec_id"]])
        hits += len(set(best) & set(part["vec_id"]))
    assert hits >= 0.98 * len(found)
    assert list(found[found["query_id"] == 100].sort_values("rank")["vec_id"]) == [3, 101, 102, 103, 104]


def test_codes_leave_few_vectors_to_compare(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 64))
    vectors = centres[rng.integers(0, 40, 3000)] + rng.standard_normal((3000, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    work = neighbours.Workspace(spark, "codes")
    usable = work.store(neighbours.usable_vectors(df, "vec_id", "v", "vec_id % 50 = 0"))
    assert neighbours.candidates(usable, work, 5, 1024, 2.5, 1000).count() <= 0.1 * 60 * 3000
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(df, "vec_id", "v", "vec_id % 50 = 0").collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    scores = unit[::50] @ unit.T
    scores[np.arange(60), np.arange(0, 3000, 50)] = -9
    true = {(50 * q, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:5]}
    assert len(found & true) >= 0.95 * len(true) == 0.95 * len(found)


def test_phrase_fingerprints_tell_shared_text(docs):
    out = {r["doc_id"]: r["fingerprint"] for r in phrases.with_phrase_fingerprint(docs, "text").collect()}
    assert out[0] == out[60] == out[61] and out[62] == out[64] == "ffff" * phrases.SLOTS
    rng = random.Random(8)
    text = words(rng, 3000).encode()
    whole, moved, other = phrases.sketches([text, b"some other beginning " + text, words(rng, 3000).encode()])
    assert (whole == moved).mean() > 0.9 > 0.2 > (whole == other).mean()
    alone = phrases.sketches([text])[0]
    assert (alone == whole).all()  # neighbours in a batch have no influence


@pytest.mark.parametrize("per_edit", [10, 1])
def test_repeated_lines_match_brute_force(spark, per_edit):
    rng = random.Random(per_edit)
    long = [words(rng, n) for n in (3, 8, 9, 10, 11, 12, 15, 40)]
    pool = [*long, "short one", "Short One \r", "\tother one", "", "  ", "\r"]
    for line in long:
        parts = line.split()
        pool.append(" ".join([*parts[:2], "changed", *parts[3:]]))
        pool.append(" ".join([*parts[:-1], "end"]))
        pool.append(" ".join([parts[0], "more", *parts[1:]]))
        pool.append(" ".join(parts[:1] + parts[2:]))
        pool.append(" ".join(["two", *parts[1:-1], "changes"]))
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 6))), "x") for i in range(40)]
    rows += [(40, None, None), rows[7]]
    rows[0] = (None, rows[0][1], "x")  # comes first
    df = spark.createDataFrame(rows, "doc_id long, text string, line string")

    def near(a, b):
        a, b = sorted((a.split(" "), b.split(" ")), key=len)
        if len(b) < per_edit:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    seen, want = [], {}
    for i, text, _ in rows[:41]:
        kept = []
        for line in (text or "").split("\n"):
            key = line.strip(" \t\r").lower()
            if not key or not any(key == s or near(key, s) for s in seen):
                kept.append(line)
            if key:
                seen.append(key)
        want[i] = None if text is None else "\n".join(kept)
    out = lines.remove_repeated_lines(df, "doc_id", "text", per_edit)
    assert out.columns == df.columns
    got = [(r["doc_id"], r["text"]) for r in out.collect()]
    assert len(got) == len(rows)
    assert {i: t for i, t in got} == want


def test_chats_read_back_what_went_in(spark):
    # made-up turns that spell out control strings
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|x", "<\\\\|im_end|>\n", "", None, "a\nb<|", "<|n|>"]
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(odd)]
    rows += [(2, 0, "assistant", "first"), (3, None, None, "x"), (3, 1, "us\ner", "y"), (3, 1, "us\ner", "y")]
    df = spark.createDataFrame(rows, "c long, turn long, role string, text string")
    out = chat.format_chats(df, "c", "turn", "role", "text")
    read = out.select("c", "first_fault", chat.read_turns(chat.joined_text("segments")).alias("t"), chat.learned_text("segments").alias("l"))
    got = {r["c"]: r for r in read.collect()}
    assert [(t["role"], t["text"]) for t in got[1]["t"]] == [(r, t or "") for c, _, r, t in rows if c == 1]
    assert got[1]["l"] == "".join(t or "" for t in odd[1::2])
    assert [(t["role"], t["text"]) for t in got[3]["t"]] == [("", "x"), ("us\ner", "y"), ("us\ner", "y")]
    assert (got[1]["first_fault"], got[2]["first_fault"], got[3]["first_fault"]) == (None, 0, 0)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_token_ids_match_the_public_encoder(docs, ranks):
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.with_token_ids(docs, "text", ranks)
    for r in bpe.with_decoded_bytes(encoded, "ids", ranks).collect():
        assert r["ids"] == public.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")


def test_decoding_knows_nulls_and_refuses_unknown_ids(spark, ranks):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [ranks[b"a"], ranks[b"b"]])], "doc_id long, ids array<int>")
    decoded = {r["doc_id"]: bytes(r["decoded"]) for r in bpe.with_decoded_bytes(rows, "ids", ranks).collect()}
    assert decoded == {1: b"", 2: b"", 3: b"ab"}
    for unknown in (-1, max(ranks.values()) + 1):
        odd = spark.createDataFrame([([unknown],)], "ids array<int>")
        with pytest.raises(Exception, match="no token has the id"):
            bpe.with_decoded_bytes(odd, "ids", ranks).collect()


def test_prefix_tables_follow_edits(ranks):
    vocabulary = bpe.Vocabulary(ranks)
    rng = random.Random(4)
    table = bpe.PrefixTable(vocabulary, b"internationalisation")
    for _ in range(60):
        start = rng.randint(0, len(table.data))
        end = rng.randint(start, min(len(table.data), start + 4))
        table.replace(start, end, rng.choice([b"", b"ing", b"the", b"\xc3\xa9", b"aaa"]))
        table.append(rng.choice([b"", b"s", b"tion"]))
        assert table.last == bpe.PrefixTable(vocabulary, table.data).last


def test_length_buckets_are_optimal():
    rng = np.random.default_rng(6)
    for cells, buckets in [(1, 3), (9, 2), (12, 4), (25, 5)]:
        longest, counts = np.sort(rng.choice(500, cells, replace=False)) + 1, rng.integers(1, 50, cells)
        best = np.array([0.0] + [np.inf] * cells)
        for _ in range(buckets):
            best = np.array([0.0] + [min(best[j] + counts[j:i].sum() * longest[i - 1] for j in range(i)) for i in range(1, cells + 1)])
        bounds = np.array(packing.optimal_bounds(longest, counts, buckets))
        assert len(bounds) <= buckets
        assert (bounds[np.searchsorted(bounds, longest)] * counts).sum() == best[-1]


def test_batches_hold_the_budget(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 0, 3, 700, 90_000, rng.randint(1, 2000)]), "b") for i in range(700)]
    df = spark.createDataFrame(rows, "id long, n int, batch string")
    out = packing.pack(df, "id", "n", budget=8000, buckets=5).toPandas()
    assert len(out) == 700 and (out["n"].fillna(0) <= out["padded_length"]).all()
    for (_, _), part in out.groupby(["bucket", "batch"]):
        assert sorted(part["place"]) == list(range(len(part)))
        assert len(part) == 1 or part["padded_length"].sum() <= 8000


def test_every_repeated_sentence_goes_on_request(spark):
    rng = random.Random(11)
    pool = [words(rng, n).capitalize() + "." for n in (1, 2, 4, 5, 12, 14, 30)] + ["Éa ß.", "漢字。", "no end"]
    texts = ["\n".join(" ".join(rng.choice(pool) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(0, 4))) for _ in range(30)]
    df = spark.createDataFrame([*enumerate(texts), (30, None), (4, texts[4])], "doc_id long, text string")
    seen, want = set(), {30: (None, 0)}
    for i, text in enumerate(texts):
        left, gone = [], 0
        for line in text.split("\n"):
            kept = []
            for part in re.findall(r".+?(?:[.](?=\s)|。|$)", line):
                key = " ".join(part.lower().split())
                gone += key in seen
                kept += [] if key in seen else [key]
                seen.add(key)
            left += kept
        want[i] = " ".join(left), gone
    out = passages.remove_repeated_passages(df, "doc_id", "text", least_words=1, line_words=1).collect()
    assert len(out) == 32
    for r in out:
        assert (None if r["text"] is None else " ".join(r["text"].lower().split())) == want[r["doc_id"]][0]
        assert (len(r["removed"]) > 0) == (want[r["doc_id"]][1] > 0)


def test_repeated_lines_of_any_length_and_long_sentences_go(spark):
    rng = random.Random(14)
    sentences = [words(rng, n).capitalize() + "." for n in (8, 12, 20)]
    short = ["Three words here.", "A line of four", "One more line of six words"]
    # a line is one short phrase, or own words with long sentences between them
    texts = []
    for i in range(40):
        mixed = [f"{rng.choice(sentences)} Own{i} {j}." for j in range(rng.randint(0, 2))]
        texts.append("\n".join(rng.sample(short, rng.randint(0, 2)) + mixed))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = set()
    out = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(df, "doc_id", "text").collect()}
    for i, text in enumerate(texts):
        left = []
        for line in text.split("\n"):
            for part in [line] if line in short else line.split(". "):
                key = part.lower().rstrip(".")
                left += [] if key in seen else [key]
                seen.add(key)
        assert " ".join(out[i].lower().replace(".", "").split()) == " ".join(" ".join(left).replace(".", "").split())


def test_repeated_passages_go_but_the_earliest(spark):
    rng = random.Random(9)

    def sentences(n):
        return " ".join(words(rng, rng.randint(6, 12)).capitalize() + "." for _ in range(n))

    shared, common = sentences(7), "And so."
    texts = [sentences(5) + "\n" + shared, f"{common} {sentences(4)} {shared} {common}\n{sentences(2)}", shared, None, "", f"{common} {sentences(2)} {common}"]
    df = spark.createDataFrame([(i, t, "u") for i, t in enumerate(texts)], "doc_id long, text string, _units string")
    out = passages.remove_repeated_passages(df, "doc_id", "text", least_words=15)
    assert out.columns == [*df.columns, "removed"]
    got = {r["doc_id"]: r for r in out.collect()}
    assert shared in got[0]["text"] and got[0]["removed"] == []
    for i in (1, 2):
        assert shared[10:-10] not in got[i]["text"]
        kept, end = "", 0
        for span in got[i]["removed"]:
            kept, end = kept + texts[i][end : span["start"]], span["end"]
        assert kept + texts[i][end:] == got[i]["text"]
    assert got[1]["text"].count(common) == 1 and got[2]["text"] == ""
    assert (got[3]["text"], got[4]["text"], got[5]["text"]) == (None, "", texts[5])


def test_repeated_passages_of_short_lines_go(spark):
    menu = "\n".join(f"{a} {b}" for a, b in zip(WORDS[:20], WORDS[20:40], strict=True))
    line, address = "Sign up for our weekly letter", "Mill Lane 4\nOld Town\nNorthshire"
    chinese = "春天来了花园里的树都开花了孩子们在草地上玩"
    mixed = "\n".join(menu.split("\n")[::-1])  # the same short lines, but never the same neighbours
    texts = [f"{menu}\nfirst one", f"{line}\nsecond one", f"{address}\n\nthird one", f"{chinese}。第四", mixed]
    texts += [f"own start\n{menu}\nown end", f"own start\n{line}\nown end", f"own start\n\n{address}\n\nown end", f"自己的{chinese[:3]}。{chinese}。完"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(df, "doc_id", "text", 15).collect()}
    assert [got[i] for i in range(5)] == texts[:5]
    assert [got[i].split() for i in (5, 6, 7)] == [["own", "start", "own", "end"]] * 3
    assert got[8] == f"自己的{chinese[:3]}。完"


def test_documents_that_share_an_id_are_told_apart(spark):
    rng = random.Random(12)
    own = [". ".join(words(rng, 8) for _ in range(4)) for _ in range(5)]
    shared = ". ".join(words(rng, 8) for _ in range(4))
    rows = [(None, own[0]), (None, own[1]), (None, own[1]), (7, own[2]), (7, own[3]), (8, own[3])]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    assert {tuple(r) for r in kept.collect()} == {(None, own[0]), (None, own[1]), (7, own[2]), (7, own[3])}
    assert kept.count() == 4
    for reused in (None, 7):
        rows = [(-1 if reused else None, f"{shared}."), (reused, f"{shared}.\n{own[0]}"), (reused, own[1]), (reused, own[2])]
        out = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
        texts = [r["text"] for r in out.collect()]
        assert sum(shared in t for t in texts) == 1 and all(any(o in t for t in texts) for o in own[:3])


def test_grades_of_held_out_documents(spark):
    rng = random.Random(10)
    rows, ratings = [], []
    for i in range(2400):
        grade = i % 3
        text = words(rng, 40)
        text = text.upper() if grade == 1 else f"{text} {rng.choice(['vile', 'nasty'])} {rng.choice(['foul', 'mean'])}" if grade == 0 else text
        rows.append((i, text))
        if i < 2100:
            ratings.append((i, grade))
    docs = spark.createDataFrame([*rows, (2400, None)], "doc_id long, text string")
    ratings = spark.createDataFrame([*ratings, (None, 1), (3, None), (4, 1)], "doc_id long, grade int")
    model = quality.train(docs, ratings, "doc_id", "text", "grade")
    assert (np.diff(model.thresholds) >= 0).all()
    kept = {r["doc_id"] for r in quality.select_graded(docs, "text", model, 2).where("doc_id >= 2100").collect()}
    good = {i for i in range(2100, 2400) if i % 3 == 2}
    assert len(kept & good) >= 0.95 * len(good) and len(kept - good - {2400}) <= 10
    everything = quality.train(docs, ratings.where("grade = 2"), "doc_id", "text", "grade")
    assert quality.select_graded(docs, "text", everything, 2).count() == 2401


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, v array<float>")
    results = [
        sharding.minimax_shards(none, "doc_id", "hash", "text"),
        simhash.near_groups(none, "doc_id", "text"),
        simhash.keep_one_of_each_group(none, "doc_id", "text"),
        neighbours.nearest(vectors, "vec_id", "v", "vec_id % 50 = 0"),
        phrases.with_phrase_fingerprint(none, "text"),
        lines.remove_repeated_lines(none, "doc_id", "text"),
        packing.pack(none, "doc_id", "hash"),
        passages.remove_repeated_passages(none, "doc_id", "text"),
        chat.format_chats(none, "doc_id", "hash", "row", "text"),
        quality.select_graded(none, "text", quality.fit([], np.array([], dtype=int)), 0),
    ]
    assert [df.count() for df in results] == [0] * len(results)


# Every name that an operator gives a column of its own.
OWN_NAMES = (
    "row id own key text_hash hash line x first last gone left atom weight size shard_ cell step power n copy kept kept_hash fingerprint _row _text _grade "
    "_cell _rank _c _start _n _g0 _own _id _hash _units _cut _left least rated grade words place_ partner unit digest found"
).split()


def test_every_operator_keeps_all_columns(spark):
    rng = random.Random(13)
    texts = [words(rng, 12), words(rng, 12), None, "", words(rng, 30)]
    rows = [(i, t, i * 7, *[f"{name}{i}" for name in OWN_NAMES]) for i, t in enumerate([*texts, texts[0]])]
    names = ["doc_id", "text", "tokens", *OWN_NAMES]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c in ('doc_id', 'tokens') else 'string'}" for c in names))
    everything = quality.fit([], np.array([], dtype=int))
    results = {
        "lines": lines.remove_repeated_lines(df, "doc_id", "text"),
        "passages": passages.remove_repeated_passages(df, "doc_id", "text"),
        "copies": simhash.keep_one_of_each_group(df, "doc_id", "text"),
        "shards": sharding.minimax_shards(df, "doc_id", "tokens", "text"),
        "batches": packing.pack(df, "doc_id", "tokens"),
        "grades": quality.select_graded(df, "text", everything, 0),
        "no grades": quality.select_graded(df, "text", everything, 2),
    }
    for name, out in results.items():
        got = out.collect()
        assert out.columns[: len(names)] == names and len(got) == (4 if name == "copies" else 6), name
        for r in got:
            assert tuple(r)[2 : len(names)] == rows[r["doc_id"]][2:], name


def test_every_row_keeps_its_columns(docs):
    for out in (lines.remove_repeated_lines(docs, "doc_id", "text"), passages.remove_repeated_passages(docs, "doc_id", "text").drop("removed")):
        assert out.columns == docs.columns and out.count() == docs.count()
        assert out.select("row", "hash").exceptAll(docs.select("row", "hash")).count() == 0
