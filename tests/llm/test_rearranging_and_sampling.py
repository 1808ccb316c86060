"""Fill-in-the-middle texts, byte-pair codes and importance resampling against plain versions.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfstar.llm import byte_pairs, fill_in_middle, importance, jobs
from shelfstar.llm.byte_pairs import BytePairs, encode_texts

DOC = "doc_id long, text string, lang string, n long, ids string"
ODD = [None, "", " ", "a", "é", "漢字かな", "\U0001F600" * 9, "plain words here", "has <P> inside", "<S><M>", "x" * 70_000, "word " * 30_000,
       "tab\tand\nlines\r\n", "same text twice", "same text twice"]


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "xx", 5, "clash") for i, t in enumerate(texts)], DOC)


def _draws(seed, key, count):
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[8 * i:8 * i + 8], 16) for i in range(count)]


# -- fill in the middle -------------------------------------------------------

def test_cuts_fall_between_code_points():
    draw = random.Random(2)
    for _ in range(50):
        texts = ["".join(draw.choice("ab é漢\U0001F600") for _ in range(draw.randrange(25))) for _ in range(9)] + [None]
        one, two = (np.array([draw.randrange(1 << 32) for _ in texts]) for _ in range(2))
        found = fill_in_middle.cut_texts(pa.array(["é", *texts]).slice(1), (one, two)).to_pylist()
        for text, row, a, b in zip(texts, found, one.tolist(), two.tolist()):
            text = text or ""
            cuts = sorted((a % (len(text) + 1), b % (len(text) + 1)))
            assert list(row.values()) == [len(text), *cuts, *(len(text[:c].encode()) for c in cuts)]


def test_middle_moves_behind_the_end(spark):
    texts = ODD + [f"document number {i} with a few ünusual letters" for i in range(200)]
    docs = _docs(spark, texts).union(_docs(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    rows = fill_in_middle.with_restored(fill_in_middle.fill_in_middle(docs)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = ("no id" if r.doc_id is None else texts[r.doc_id]) or ""
        one, two, three, four = _draws(1, r.doc_id, 4)
        a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        form = "plain" if re.search("<[PSM]>", text) or not text or three % 100 >= 90 else "spm" if four % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        assert (r.form, r.n, r.output, r.restored) == (form, len(text), output, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (a, b - a))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_nothing_to_rearrange(spark):
    assert fill_in_middle.with_restored(fill_in_middle.fill_in_middle(_docs(spark, []))).collect() == []


# -- byte pairs ---------------------------------------------------------------

def _random_texts(count):
    draw = random.Random(1)
    near = "aabbc  \n\t'sS'tré中՘\U0001F600!?_-\xa0 12"
    for i in range(count):
        if i % 3 == 0:
            yield "".join(draw.choice("ethaonis") for _ in range(draw.randrange(60)))
        elif i % 3 == 1:
            yield "".join(draw.choice(near) for _ in range(draw.randrange(30)))
        else:
            wide = [draw.choice([draw.randrange(32, 127), draw.randrange(128, 0x3000), draw.randrange(0x10000, 0x1f000)]) for _ in range(12)]
            yield "".join(map(chr, wide)) + "<|endoftext|>"


def test_ids_equal_the_library(byte_file):
    from tokenizers import Tokenizer
    library, own = Tokenizer.from_file(byte_file), BytePairs(byte_file)
    texts = [t or "" for t in ODD] + ["ab" * 3000, "<|endoftext|>", "<|EndOfText|>", "'" * 50, *_random_texts(3000)]
    for text, ids in zip(texts, own.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:80]
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False) == text


def test_every_token_is_its_own_encoding(byte_file):
    own = BytePairs(byte_file)
    tokens = [bytes(own._bytes[a:b]) for a, b in zip(own._offsets, own._offsets[1:])]
    whole = [i for i, t in enumerate(tokens) if i not in own.special.values() and t != byte_pairs.GAP]
    for i, ids in zip(whole, own.search_many([tokens[i] for i in whole])):
        assert np.frombuffer(ids, "<u4").tolist() == [i]


def test_search_of_one_piece_and_of_many_agree(byte_file):
    own, draw = BytePairs(byte_file), random.Random(5)
    pieces = ["".join(draw.choice("aeinrst") for _ in range(draw.randrange(1, 40))).encode() for _ in range(300)]
    assert own.search_many(pieces) == [own.search(p).tobytes() for p in pieces]


def test_limits_on_memory_change_no_ids(byte_file, monkeypatch):
    texts = [t or "" for t in ODD] + list(_random_texts(300))
    expected = BytePairs(byte_file).encode(texts)
    for name, value in (("MOST_KNOWN", 5), ("LONGEST_KNOWN", 2), ("MOST_PIECES", 3), ("CHUNK", 40), ("SHORT", 6)):
        monkeypatch.setattr(byte_pairs, name, value)
    own = BytePairs(byte_file)
    assert own.encode(texts) == expected
    assert [own.decode(ids) for ids in expected] == texts


def test_encoded_documents(spark, byte_file):
    rows = encode_texts(_docs(spark, ODD), byte_file, decode=True).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(ODD)}
    assert encode_texts(_docs(spark, []), byte_file).collect() == []


# -- importance ---------------------------------------------------------------

def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _buckets(text):
    words = _words(text)
    return [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


@pytest.mark.parametrize("words, size", [(1 << 17, 1 << 20), (7, 10), (1, 1)])
def test_checksums_of_runs(monkeypatch, words, size):
    monkeypatch.setattr(importance, "BLOCK_WORDS", words)
    monkeypatch.setattr(importance, "BLOCK_BYTES", size)
    texts = [None, "", "--", "One", "two  TWO,two", "Émile a-b c", "z" * 300 + " end", "7 x " * 40]
    found, counted = [Counter() for _ in texts], Counter()
    for runs, owners in importance.word_runs(texts):
        counted.update(owners.tolist())
        for crc, owner in zip(runs.crc.tolist(), runs.owner.tolist()):
            found[owner][crc % 10_000] += 1
    assert found == [Counter(_buckets(t)) for t in texts]
    assert [counted[i] for i in range(len(texts))] == [len(_words(t)) for t in texts]


def test_draw_matches_plain_version(spark):
    draw = random.Random(9)
    plain, special = "the of and to in was".split(), "theorem proof lemma".split()
    texts = [" ".join(draw.choice(special if i % 5 == 0 and draw.random() < .7 else plain) for _ in range(draw.randrange(10, 60))) for i in range(150)]
    texts += ODD
    target = ["theorem lemma proof " * 9, None, "the proof of the lemma"]
    rows = {r.doc_id: r for r in importance.resample(_docs(spark, texts), spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    counts, wanted = (Counter(b for t in some for b in _buckets(t)) for some in (texts, target))
    all_s, all_t = sum(counts.values()), sum(wanted.values())
    expected = []
    for i, text in enumerate(texts):
        own = _buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (all_s + 10_000) / ((counts[b] + 1) * (all_t + 10_000)))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        noise = math.floor(-1000 * math.log(-math.log((_draws(7, i, 1)[0] + 0.5) / 4294967296)))
        assert (rows[i].n_features, rows[i].weight, rows[i].score) == (len(own), weight, weight + noise)
        if len(_words(text)) >= 20:
            expected.append((-(weight + noise), i))
    chosen = [i for _, i in sorted(expected)[:len(expected) * 25 // 100]]
    assert {i: r.rank for i, r in rows.items()} == {i: chosen.index(i) + 1 if i in chosen else None for i in range(len(texts))}


def test_ties_and_empty_tables(spark):
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    docs = _docs(spark, [text] * 8).withColumn("doc_id", F.lit(3).cast("long"))
    ranks = [r.rank for r in importance.resample(docs, docs).collect()]
    assert sorted(ranks, key=lambda r: r or 9) == [1, 2, *[None] * 6]
    nothing = _docs(spark, [])
    assert importance.resample(nothing, nothing).collect() == []


# -- jobs -----------------------------------------------------------------------

def test_jobs_cover_their_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    count = spark.read.parquet(f"{folder}/documents.parquet").count()
    rearranged, codes, drawn = (job(spark, folder).collect() for job in (jobs.rearranged_documents, jobs.byte_pair_codes, jobs.benchmark_like_documents))
    texts = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rearranged) == len(codes) == len(drawn) == count
    assert {r.doc_id: r.restored_sha256 for r in rearranged} == {r.doc_id: r.decoded_sha256 for r in codes} == texts
