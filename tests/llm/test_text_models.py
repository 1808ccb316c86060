"""Language-model scores, language identification and leak search against plain versions.

All texts are made up for the tests.
"""

import math
import pickle
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfstar.llm import decontaminate, interpolation, language_id
from shelfstar.llm.text import bounded, split_words, text_bytes

DOC = "doc_id long, text string, lang string, source string, n_chars long, score double"


def _docs(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, "s", None, 9.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def test_words_match_plain_split():
    texts = ["The the  THE\t\x0bend", "", None, " é ß x", "\n", "a" * 3000 + " b", "last"]
    batch = pa.record_batch({"text": pa.array(texts)})
    hashes = {}
    for part in bounded(batch, most=10):
        found = split_words(text_bytes(part["text"]))
        for i, text in enumerate(part["text"].to_pylist()):
            own = (text or "").encode().lower().split()
            assert found.first[i + 1] - found.first[i] == len(own)
            for word, value in zip(own, found.hash[found.first[i]:].tolist()):
                assert hashes.setdefault(word, value) == value
    assert len(set(hashes.values())) == len(hashes)


def test_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(interpolation, "CHUNK_TOKENS", 50)
    monkeypatch.setattr(interpolation, "PART_NGRAMS", 40)
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["a", "B", "b", "cc", "of the", "zz"]) for _ in range(draw.randrange(30))) for _ in range(60)]
    texts[3], texts[5], texts[9] = None, "", "unseen words only"
    held = [zlib.crc32(str(i).encode()) % 7 == 2 or i == 9 for i in range(len(texts))]
    docs = _docs(spark, texts).withColumn("kind", F.lit("clash"))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    rows = {r.doc_id: r for r in interpolation.score_texts(docs, (fold == 2) | (F.col("doc_id") == 9), fold == 3).collect()}
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for own, h in zip(tokens, held) if not h for w in own)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].train_tokens) == (held[i], len(own), total)
        assert rows[i].n_known == sum(w in counts for w in own)
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0


def test_model_beats_single_counts_on_held_out_texts(spark):
    draw = random.Random(1)
    follow = {i: [draw.randrange(50) for _ in range(3)] for i in range(50)}
    texts = []
    for _ in range(300):
        word, own = draw.randrange(50), []
        for _ in range(60):
            own.append(f"w{word}")
            word = draw.choice(follow[word])
        texts.append(" ".join(own))
    rows = interpolation.score_texts(_docs(spark, texts), F.col("doc_id") % 5 == 0, F.col("doc_id") % 5 == 1).where("held_out").collect()
    assert sum(r.score for r in rows) > 0.5 * sum(r.base_score for r in rows)


def test_scores_of_no_documents(spark):
    assert interpolation.score_texts(_docs(spark, []), F.lit(False), F.lit(None).cast("boolean")).count() == 0


def test_code_lengths_match_plain_contexts():
    training = {"x": "abracadabra abra", "y": "banana bandana"}
    counts = {k: np.unique(language_id.byte_grams(text_bytes(pa.array([t]))), return_counts=True) for k, t in training.items()}
    model = language_id._model(counts)
    trees = {}
    for name, text in training.items():
        data = b"\n\n\n" + text.encode()
        trees[name] = [Counter((data[i - k:i], data[i]) for i in range(3, len(data))) for k in range(4)]

    def bits(tree, context, byte):
        if len(context) == 0 and not tree[0][b"", byte]:
            seen = {b: n for (c, b), n in tree[0].items() if c == b""and n}
            return math.log2((sum(seen.values()) + len(seen)) / len(seen)) + 8
        seen = {b: n for (c, b), n in tree[len(context)].items() if c == context and n}
        if byte in seen:
            return math.log2((sum(seen.values()) + len(seen)) / seen[byte])
        escape = math.log2((sum(seen.values()) + len(seen)) / len(seen)) if seen else 0
        return escape + bits(tree, context[1:], byte)

    texts = ["abra bandana", "Banana!", "", "é zz abraz", "a"]
    found = model.code_lengths(text_bytes(pa.array(texts)))
    for row, name in zip(found, model.languages):
        for value, text in zip(row, texts):
            data = b"\n\n\n" + text.lower().encode()
            assert value == pytest.approx(sum(bits(trees[name], data[i - 3:i], data[i]) for i in range(3, len(data))), rel=1e-4)


def test_languages_are_told_apart(spark):
    words = {"en": "the and of to river under stone".split(), "de": "der und das nicht fluss unter stein".split()}
    draw = random.Random(2)
    langs = [draw.choice(["en", "de"]) for _ in range(200)]
    texts = [" ".join(draw.choice(words[x]) for _ in range(20)) for x in langs]
    texts[:4], langs[3] = [None, "", "12 345 -- !", "the river"], None
    docs = _docs(spark, texts, langs)
    model = language_id.learn_languages(docs.where("doc_id < 100"))
    rows = {r.doc_id: r for r in language_id.identify_languages(docs.withColumn("lang", F.lit("??")), model).collect()}
    assert [rows[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]
    assert all(rows[i].lang_pred == langs[i] and 0.5 < rows[i].score <= 1 for i in range(4, 200))
    nothing = language_id.learn_languages(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    assert language_id.identify_languages(docs.where("false"), model).count() == 0


def _least_edits(item, words):
    row = list(range(len(item) + 1))
    best = row[-1]
    for word in words:
        new = [0]
        for i, own in enumerate(item):
            new.append(min(row[i] + (own != word), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_leaks_match_full_edit_distance(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["the"] * 100
    words = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    items = [words(draw.randrange(5, 60)) for _ in range(30)] + [["the", "w1"], ["w7"], ["w5", "the", "w6"]]
    texts, expected, near = [], set(), set()
    for i in range(300):
        own = words(draw.randrange(0, 200))
        if i % 2:
            copy = list(draw.choice(items))
            for _ in range(draw.randrange(0, len(copy) // 5 + 2)):
                at = draw.randrange(len(copy))
                copy[at:at + draw.randrange(2)] = [f"new{draw.randrange(99)}"] * draw.randrange(2)
            at = draw.randrange(len(own) + 1)
            own[at:at] = copy
        texts.append(", ".join(own).upper())
        for j, item in enumerate(items):
            edits = _least_edits(item, own)
            if edits <= len(item) // 5:
                (expected if edits == 0 else near).add((i, j, edits))
    benchmark = spark.createDataFrame([(j, " ".join(x)) for j, x in enumerate(items)] + [(97, None), (98, "")], "item_id long, text string")
    docs = _docs(spark, texts + [None, ""])
    rows = decontaminate.find_leaks(docs, benchmark, block_items=20).collect()
    found = {(r.doc_id, r.item_id, r.edits) for r in rows}
    assert len(rows) == len(found)
    assert expected <= found <= expected | near
    assert len(found & near) >= 0.9 * len(near)
    assert decontaminate.find_leaks(docs, benchmark.where("false")).count() == 0
    assert decontaminate.find_leaks(docs.where("false"), benchmark).count() == 0


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5, 7, 10, 15, 16, 20, 32, 45, 64, 130, 515, 1024])
def test_edited_copies_of_every_length_are_found(length):
    draw = random.Random(length)
    count = 60 if length > 100 else 200
    # Longer items of up to twice the length are easier to find and must not hide those of the length itself.
    items = [[f"i{i}w{j}" for j in range(length if i < count else length * 2 - 1)] for i in range(count + 40)]
    index = decontaminate.ItemIndex(list(range(len(items))), [" ".join(x) for x in items])
    texts = []
    for item in items[:count]:
        copy = list(item)
        for _ in range(length // 5):
            at = draw.randrange(len(copy))
            copy[at:at + draw.randrange(2)] = [f"new{draw.randrange(10 ** 9)}"] * draw.randrange(2)
        texts.append(" ".join([f"x{draw.randrange(10 ** 9)}" for _ in range(draw.randrange(300))] + copy))
    split = split_words(text_bytes(pa.array(texts)), decontaminate.SEPARATORS)
    text, item, _ = index.search(split.hash, split.first)
    assert (text == item).all()
    assert len(text) >= 0.92 * count


def test_one_long_item_does_not_widen_the_others():
    long = [f"l{i}" for i in range(8000)]
    texts = [" ".join(f"i{i}w{j}" for j in range(8)) for i in range(2000)] + [" ".join(long)]
    index = decontaminate.ItemIndex(list(range(len(texts))), texts)
    assert len(pickle.dumps(index)) < 40 << 20
    long[100:4000:10] = ["new"] * 390
    split = split_words(text_bytes(pa.array(["x y " + " ".join(long), "none", "z " + texts[7]])), decontaminate.SEPARATORS)
    assert [x.tolist() for x in index.search(split.hash, split.first)] == [[0, 2], [2000, 7], [390, 0]]


def test_item_blocks_are_bounded_by_words_and_items():
    items = [{"text": "a-b. " * n} for n in (1, 2, 9, 1, 1, 1, 1, 0)]
    blocks = list(decontaminate.item_blocks(items, most_items=3, most_words=8))
    assert [x for block in blocks for x in block] == items
    assert [len(block) for block in blocks] == [2, 1, 3, 2]
