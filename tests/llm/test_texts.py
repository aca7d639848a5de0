"""Operators on single texts, with small rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from tripflow.llm.language import UNSEEN, language, log_likelihoods, train_languages
from tripflow.llm.lattice import PieceIndex
from tripflow.llm.quality import fit_forest, quality, statistics, train_quality
from tripflow.llm.segmentation import Segmenter, decode, encode_documents
from tripflow.llm.token_counts import token_count
from tripflow.llm.toxicity import toxicity, train_toxicity
from tripflow.llm.vocabulary import load_vocabulary

ODD_TEXTS = [None, "", " ", "a  b ", "▁x ▁", "日本🎉\n\tç", "a" * 400, " " * 40 + "x" + " " * 33, "<s> </s> <0x41>", "the the\n" * 9]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def _texts(spark, texts):
    # the extra column clashes with names the operators use inside
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_token_counts_equal_the_library(spark, vocabulary):
    rnd = random.Random(1)
    texts = ODD_TEXTS + ["".join(rnd.choice("abé ▁ thein.\n-=  日01") for _ in range(rnd.randint(1, 60))) for _ in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = _texts(spark, texts).select("doc_id", token_count("text", vocabulary).alias("c")).orderBy("doc_id").collect()
    assert [r["c"]["n_tokens"] for r in rows] == [len(library.encode(t or "")) for t in texts]
    assert [r["c"]["n_bytes"] for r in rows] == [len((t or "").encode()) for t in texts]


def test_every_text_survives_encoding(spark, vocabulary):
    encoded = encode_documents(_texts(spark, ODD_TEXTS)).withColumn("text", decode("ids", vocabulary))
    rows = encoded.orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [t or "" for t in ODD_TEXTS] and all(r["restored"] for r in rows)
    assert encode_documents(_texts(spark, ODD_TEXTS).limit(0)).count() == 0


def test_n_best_cuts_equal_brute_force(vocabulary):
    segmenter = Segmenter(vocabulary)

    def cuts(word):
        if not word:
            yield 0.0, ()
        for k in range(1, len(word) + 1):
            i = segmenter.number.get(word[:k])
            if i is not None or k == 1:
                score, ids = (segmenter.scores[i], (segmenter.ids[i],)) if i is not None else (segmenter.unknown, tuple(segmenter.spelled(word[0])))
                yield from ((score + s, ids + rest) for s, rest in cuts(word[k:]))

    for word in (" there", " thé\n", " ab日c", " a"):
        every = sorted(cuts(word), reverse=True)
        found = segmenter.search(word, 6)
        assert np.allclose([s for s, _ in found], [s for s, _ in every[:6]])
        ids, rows = segmenter.best([word])
        assert tuple(ids.tolist()) == every[0][1] and rows[0, 2] == pytest.approx(every[0][0])


def test_long_words_with_many_equal_cuts(vocabulary):
    segmenter = Segmenter(vocabulary)
    for word in (" " + "a" * 5000, " " + "ab日c" * 30, " " + "the" * 14):
        found = segmenter.search(word, 5)
        assert len({ids for _, ids in found}) == 5 and all(segmenter.spell(ids) == word.encode() for _, ids in found)
        assert all(a >= b - 1e-6 for (a, _), (b, _) in zip(found, found[1:]))
        _, (row,) = segmenter.best([word])
        assert row[2:4] == pytest.approx([found[0][0], found[0][0] - found[1][0]], abs=1e-6) and row[4]


def test_word_scores_sum_over_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "ba", "▁a", "bab"]
    index, numbers = PieceIndex(pieces), {piece: i for i, piece in enumerate(pieces)}
    chances = np.append(np.random.default_rng(1).random((len(pieces), 2)) / 4, [[0, 0]], axis=0)
    rnd = random.Random(5)
    for size in (1, 6, 39, 40, 300):
        word = "▁" + "".join(rnd.choices("abc", [5, 5, 1], k=size))
        logs = [np.zeros(2)]
        for end in range(1, len(word) + 1):
            ways = [logs[k] + np.log(chances[numbers[word[k:end]]]) for k in range(max(0, end - 3), end) if word[k:end] in numbers]
            logs.append(np.logaddexp.reduce(ways or [logs[end - 1] + np.log(UNSEEN)]))
        assert np.allclose(log_likelihoods([word], index, numbers, chances)[0], logs[-1])


def test_languages_are_told_apart_by_text_alone(spark, vocabulary):
    known = {"en": "the house is near the water and the old road", "de": "das haus ist nah am wasser und der alten straße"}
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choices(known[lang].split(), k=12)), lang) for i, lang in enumerate(["en", "de"] * 30)] + [(99, None, None)]
    models = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary)
    asked = ["The OLD road", "die alte straße und das haus", "12 34 !", None, ""]
    got = [r["l"] for r in _texts(spark, asked).select("doc_id", language("text", models).alias("l")).orderBy("doc_id").collect()]
    assert [r["lang_pred"] for r in got] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got)


def test_text_statistics_by_hand():
    text = "one two three\none two three\n\n# $ ok one two three"
    words = text.split()
    assert statistics(text)[:5] == [len(words), sum(map(len, words)), 2, 1, 9]
    assert statistics(None)[:5] == [0, 0, 0, 0, 0]


def test_trees_keep_their_direction():
    rnd = np.random.default_rng(0)
    rows = rnd.random((3000, 2))
    labels = ((rows[:, 0] > 0.5) ^ (rnd.random(3000) < 0.2)).astype(float)
    forest = fit_forest(rows, labels, [1, 0])
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.3)])
    scores = forest.score(line)
    assert (np.diff(scores) >= -1e-12).all() and scores[-1] - scores[0] > 0.4


def test_classifiers_learn_from_labels_and_take_odd_rows(spark):
    rnd = random.Random(3)
    plain = [a + b for a in "river stone window garden letter music silver morning paper table".split() for b in ("", "s", "like")]
    # made-up documents: label 1 for those with a made-up slur, or for tidy ones
    # made-up documents, some with a made-up slur and some full of marks
    rows = []
    for i in range(300):
        bad = i % 3 == 0
        words = rnd.choices(plain, k=70) + (["zzgrrk"] * 3 if bad else [])
        rnd.shuffle(words)
        rows.append((i, " ".join(w + "%%%" if i % 5 == 0 else w for w in words), int(bad), int(i % 5 != 0)))
    docs = spark.createDataFrame([(r[0], r[1]) for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows if r[0] < 200] + [(5000, 1, 1), (1, None, None)], "doc_id long, toxic int, quality int")
    weights = train_toxicity(docs, labels)
    forest = train_quality(docs, labels)
    got = docs.where("doc_id >= 200").select("doc_id", toxicity("text", weights).alias("t"), quality("text", forest).alias("q")).collect()
    assert all((r["t"] >= 0.3) == (r["doc_id"] % 3 == 0) for r in got)
    assert all(r["q"]["kept"] == (r["doc_id"] % 5 != 0) for r in got)
    odd = _texts(spark, ODD_TEXTS).select(toxicity("text", weights).alias("t"), quality("text", forest).alias("q")).collect()
    assert all(0 <= r["t"] <= 1 and not r["q"]["kept"] for r in odd)
    none = labels.limit(0)
    assert train_quality(docs, none).score(np.zeros((1, 11))) == pytest.approx(0.5)
    assert len(train_toxicity(docs, none)) == len(weights)
