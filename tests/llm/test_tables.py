"""Operators on whole tables against brute force, with small rows made up for
the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tripflow.llm.chat import PartWriter, escape, formatted_conversations, read_turn, unescape
from tripflow.llm.components import components
from tripflow.llm.mixing import mix, mix_by_weight, route, shared_targets
from tripflow.llm.near_text import near_copies
from tripflow.llm.near_vectors import near_vectors
from tripflow.llm.shingles import alike, shingles
from tripflow.llm.small_world import SmallWorld
from tripflow.llm.url_filter import judge_pages


def _least_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_near_copies_equal_brute_force(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    common = " ".join(words[:30])
    texts = [None, "", " \t", "one two", "ONE two", "one two three"]
    for _ in range(12):
        base = rnd.choices(words, k=rnd.randint(20, 120))
        for _ in range(6):
            copy = list(base)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    texts += [f"{common} {' '.join(rnd.choices(words, k=9))}" for _ in range(20)] + texts[10:14]
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)]
    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and alike(sets[a], sets[b])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    got = near_copies(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == _least_reachable(sets, links)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}
    assert near_copies(docs.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rnd.normal(size=16) * 0.15).tolist() for i in range(240)]
    rows = [(i, v, i % 12 % 2) for i, v in enumerate(vectors)] + [(500 + i, vectors[0], 0) for i in range(3)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, vectors[0], None), (903, [None, *vectors[0][1:]], 0), (904, [float("nan"), *vectors[0][1:]], 0), (905, [], 0)]
    units = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows}
    links = [(a, b) for a in units for b in units if a < b and units[a][1] == units[b][1] and units[a][0] @ units[b][0] >= 0.93]
    got = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    want = _least_reachable([r[0] for r in rows + odd], links)
    assert {r["vec_id"]: r["component_id"] for r in got} == want
    assert {r["vec_id"]: r["n_links"] for r in got} == {i: sum(i in link for link in links) for i in want}


def test_rare_links_between_many_vectors_are_found(spark):
    rnd = np.random.default_rng(8)
    vectors = rnd.normal(size=(6000, 256))
    vectors[:, 0] += 16  # a direction that all share
    vectors[-60:] = vectors[:60] + rnd.normal(size=(60, 256)) * 0.2
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    got = {(r["component_id"], r["vec_id"]) for r in near_vectors(rows).where("not kept").collect()}
    assert got == {(i, 5940 + i) for i in range(60)}


def test_graph_search_equals_full_comparison():
    rnd = np.random.default_rng(3)
    spread = rnd.normal(size=(1500, 24))
    crowd = spread[0] + rnd.normal(size=(700, 24)) * 0.1  # more near copies than the widest beam holds
    scaled = np.tile(spread[1], (300, 1))  # equal once scaled
    for vectors in (spread, np.r_[spread, crowd, scaled], crowd, spread[:1], spread[:2], rnd.normal(size=(50, 1))):
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        asked = units + rnd.normal(size=units.shape) * 0.03
        asked /= np.linalg.norm(asked, axis=1, keepdims=True)
        rows, nodes = SmallWorld(units, 0.93).near(asked)
        found, want = set(zip(rows.tolist(), nodes.tolist())), set(zip(*(x.tolist() for x in np.nonzero(asked @ units.T >= 0.93))))
        assert len(found) == len(rows) and found <= want and len(found) >= 0.99 * len(want)


def test_near_vectors_of_an_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int, links int")).count() == 0


def test_url_rules_with_a_cascade_of_several_levels(spark):
    urls = [(i, f"https://A{i}.b{i % 9}.Example.{'com' if i % 2 else 'net'}/{'en' if i % 3 else 'de'}/{i}?q=/x/") for i in range(400)]
    urls += [(900, None), (901, "no address"), (902, "http://net"), (903, "http://x.net/"), (904, "a://b.net#/en/"), (905, "")]
    rules = [("net/", "block"), ("b1.example.com/", "block"), ("example.net/en/", "allow"), ("b2.example.net/", "allow"), ("b2.example.net/", "block")]

    def judge(url):
        host, _, path = (url or "").partition("://")[2].partition("#")[0].partition("?")[0].partition("/")
        path = "/" + path if "/" in (url or "").partition("://")[2].partition("#")[0] else ""
        fits = [r for r, _ in rules if (f".{host.lower()}").endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        best = max(fits, key=lambda r: (len(r), r), default=None)
        return best, "block" if (best, "block") in rules else "allow"

    pages = spark.createDataFrame(urls, "page_id long, url string")
    listed = spark.createDataFrame(rules, "rule string, verdict string")
    for bits in (1, 10):
        got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_pages(pages, listed, bits).collect()}
        assert got == {i: judge(url) for i, url in urls}
    assert judge_pages(pages.limit(0), listed).count() == 0


def test_mix_meets_targets_and_spares_repetitions(spark):
    taken = route({("a",): 100, ("b",): 100, ("a", "b"): 100}, {"a": 150, "b": 150})
    assert taken == {("a",): 100, ("b",): 100, ("a", "b"): 100}
    assert shared_targets({"a": 10, "b": 100, None: 100}) == {"a": 20.0, "b": 295 / 3, None: 590 / 3}
    rnd = random.Random(6)
    rows = [(i, " ".join(["w"] * rnd.randint(0, 40)) if i % 50 else None, rnd.choice(["a", "b", None])) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed, targets = mix_by_weight(docs)
    got = mixed.collect()
    assert len(got) == 2000 and all(0 <= r["copies"] <= 2 for r in got)
    for row in targets.collect():
        words = sum(r["size"] * r["copies"] for r in got if r["sources"] == row["sources"])
        assert abs(words - row["target"]) <= 40
    assert sorted(got) == sorted(mix_by_weight(docs)[0].collect())
    assert mix(spark.createDataFrame([], "doc_id long, size long, sources array<string>"), {}).count() == 0


def test_chat_turns_read_back(spark):
    # made-up turns with strings that look like control marks
    texts = ["plain", r"<|end|> <\|x|> <\\|", "### Assistant: </turn>", None, ""]
    assert all(unescape(escape(t)) == t and "<|" not in escape(t) for t in texts if t)
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, 0, None, "hi"), (2, 0, None, "hi")]
    got = {r["conv_id"]: r for r in formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows[:5])
    loss = "".join(r[3] or "" for r in rows[:5] if r[2] == "assistant")
    assert got[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert (got[2]["n_turns"], got[2]["loss_chars"]) == (2, 0)
    assert read_turn("<|turn|>user<|says|>a<|end|>\n") == ("user", "a")


def test_long_chat_turns_stay_whole(spark):
    # a made-up turn, longer than Spark's JSON reader takes
    size = 20_000_001
    row = spark.range(1).selectExpr("id conv_id", "id turn", "'assistant' role", f"repeat('a', {size}) text")
    got = formatted_conversations(row).first()
    assert (got["loss_chars"], got["loss_sha256"]) == (size, hashlib.sha256(b"a" * size).hexdigest())


def test_attachments_become_placeholders_in_order():
    writer = PartWriter()
    blank = dict.fromkeys(["text", "uri", "width", "height", "seconds", "pages"])
    for part in ({"kind": "text", "text": "see "}, {"kind": "image", "uri": "a.png", "width": 56, "height": 29}, {"kind": "audio", "seconds": 2.0}, {"kind": "document", "pages": 3}, {"kind": None}):
        writer.visit(blank | part)
    assert writer.finish() == "see <|image|><|audio|><|document|>"
    assert [(a["place"], a["tokens"]) for a in writer.attachments] == [(4, 4), (13, 25), (22, 2400)]


def test_marks_split_over_text_parts_stay_text():
    rnd = random.Random(9)
    # made-up texts of pieces of control marks, cut at random places
    for _ in range(300):
        text = "".join(rnd.choices(["<", "|", "\\", "end", "|>", "a", "<|"], k=12))
        cuts = sorted(rnd.choices(range(len(text) + 1), k=3))
        writer = PartWriter()
        for start, end in zip([0, *cuts], [*cuts, len(text)]):
            writer.visit({"kind": "text", "text": text[start:end]})
        assert "<|" not in writer.finish() and unescape(writer.text) == text
