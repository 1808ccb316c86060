"""Token files, archives, fingerprints, mixes and URL rules against plain versions.

All texts, pages and addresses are made up for the tests.
"""

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfstar.llm import components, jobs, mixing, piecewise_hash, simhash, text, token_files, token_lengths, url_filter, warc
from shelfstar.llm.encoding import WordEncoder
from shelfstar.llm.neighbour_edits import compare_with_edits
from shelfstar.llm.sql import LENGTH_HISTOGRAM, URL_VERDICTS

DOC = "doc_id long, text string, lang string, source string, n_chars long, key string, part int"
TEXTS = ["Don't STOP. now, now..", None, "", "x" * 5000, "É. x² 'll \x01 mark\x01 ., 中文。", "a b c", "a b c", "   ", "the end"]


def _docs(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, None, sources[i] if sources else "s", None, "k", 3) for i, t in enumerate(texts)], DOC)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("most", [4, 500_000])
def test_word_ids_match_whole_texts(tokenizer, most):
    from tokenizers import Tokenizer
    texts = [None, "", "  a\x0b B\x1cc d ", "I'm it's don't. a'b, \xc9!\xe9?! x\x01y ***a*** \xe9. 12. 12.5%", "\u201ca\u201d. \u65e5\u672c \u8a9e\u3002 a\u3002b.", "a. a, a"]
    encoder, plain = WordEncoder(tokenizer, most), Tokenizer.from_file(tokenizer)
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts))
        found = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert encoder.count(pa.array(texts)).tolist() == list(map(len, found))


def test_token_files_round_trip(spark, scratch_dir, tokenizer):
    from tokenizers import Tokenizer
    docs = _docs(spark, TEXTS).union(spark.createDataFrame([(None, "no id", None, None, None, None, None), (5, "a b c", None, None, None, None, None)], DOC))
    token_files.write_token_files(docs, scratch_dir + "/t", tokenizer, end_id=70_000, file_tokens=20)
    rows = sorted(token_files.read_token_files(spark, scratch_dir + "/t").collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(tokenizer)
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    start = 0
    assert len(rows) == len(order)
    for row, doc in zip(rows, order):
        ids = plain.encode(doc.text or "", add_special_tokens=False).ids + [70_000]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(docs.where("false"), scratch_dir + "/none", tokenizer)
    assert token_files.read_token_files(spark, scratch_dir + "/none").count() == 0


@pytest.mark.parametrize("most", [3, 300, 70_000, 2 ** 32 - 1])
def test_any_token_is_found_directly(most):
    ids = np.random.default_rng(most).integers(0, most, 3000, endpoint=True).astype(np.uint32)
    file = token_files.TokenFile(token_files.pack_tokens(ids, [1, None], np.array([10, 3000])))
    assert file.doc_ids == [1, None]
    assert [file.token(i) for i in range(3000)] == ids.tolist()
    for start, end in [(0, 3000), (511, 513), (7, 7), (2999, 3000), (13, 1900)]:
        assert file.tokens(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        file.token(3000)


def test_length_totals_match_sql(spark, tokenizer):
    docs = _docs(spark, TEXTS + [f"word {'x ' * (i % 2500)}" for i in range(60)])
    lengths = token_lengths.document_lengths(docs, tokenizer)
    histogram = token_lengths.length_histogram(lengths)
    numbers = lengths.toPandas()
    connection = duckdb.connect()
    connection.register("numbers", numbers)
    expected = connection.sql(LENGTH_HISTOGRAM).fetchall()
    assert sorted(map(tuple, histogram.collect())) == expected
    values = sorted(numbers["length"])
    for limit in (0, 1, 5, 1111, 99_999):
        assert token_lengths.tokens_kept(histogram, limit) == sum(min(x, limit) for x in values)
    assert token_lengths.length_at_quantile(histogram, 0.5) == values[-(-len(values) // 2) - 1]
    assert token_lengths.length_histogram(lengths.where("false")).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "http://a/", "<p>one</p>"), (2, "http://b/ x\r\n", "<p>one</p>"), (3, None, None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n\r\n"),
             (2, "http://b/", "<p>one</p>"), (None, "n", "<p>one</p>"), (None, "n", "alone"), (6, "long", "y" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS payload", "2 AS record_type")
    warc.write_warc(warc.resolve_revisits(table), scratch_dir + "/w", records_per_file=2)
    rows = warc.read_warc(spark, scratch_dir + "/w").collect()
    groups = defaultdict(list)
    for page, _, html in pages:
        groups[html or ""].append(page)
    expected = Counter()
    for page, _, html in pages:
        payload = (html or "").encode()
        kept = max((p for p in groups[html or ""] if p is not None), default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response = page == kept
        expected[page, len(payload), digest, "response" if response else "revisit", None if response else kept, payload if response else b""] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in rows) == expected
    small = warc.resolve_revisits(table, least_bytes=11)
    assert {r.record_type for r in small.where("payload_bytes < 11").collect()} == {"response"}


def test_fingerprints_survive_edits():
    draw = random.Random(0)
    texts = [" ".join(f"{draw.randrange(10 ** 6)}" for _ in range(draw.randrange(30, 900))).encode() for _ in range(40)]
    for text, other in zip(texts, texts[1:]):
        own, at = piecewise_hash.fingerprint(text), draw.randrange(len(text))
        assert own == piecewise_hash.fingerprint(bytes(text))
        assert piecewise_hash.likeness(own, piecewise_hash.fingerprint(text[:at] + b"edited" + text[at:])) > 0.7
        assert piecewise_hash.likeness(own, piecewise_hash.fingerprint(other)) < 0.3
    assert piecewise_hash.likeness(piecewise_hash.fingerprint(b""), piecewise_hash.fingerprint(b"")) == 1


@pytest.mark.parametrize("count", [0, 1, 2, 40])
def test_neighbours_follow_by_descending_id(spark, count):
    draw = random.Random(count)
    texts = ["".join(draw.choice("abé \n") for _ in range(draw.randrange(40))) for _ in range(count)]
    if count > 2:
        texts[3] = None
    rows = {r.doc_id: r for r in compare_with_edits(_docs(spark, texts)).collect()}
    assert sorted(rows) == list(range(count))
    for i, text in enumerate(texts):
        text, other = text or "", texts[i - 1] or ""
        edited = (text[:len(text) - len(text) // 2] + other[:len(text) // 2]).encode()
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited).hexdigest())
        assert rows[i].fingerprint == piecewise_hash.fingerprint(text.encode())
        assert rows[i].near_next == piecewise_hash.likeness(rows[i].fingerprint, piecewise_hash.fingerprint(other.encode()))


def test_mix_meets_targets(spark):
    draw = random.Random(4)
    sources = [draw.choice(["a", "a", "a", "b", "Z", None, "é"]) for _ in range(400)]
    texts = ["w " * draw.randrange(400) for _ in sources]
    texts[0], sources[1], texts[1] = None, "tiny", "one two"
    docs = _docs(spark, texts, sources)
    rows = mixing.mix_sources(docs, shard_words=9000).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5), shard_words=9000).collect())
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(rows) == len(texts) and sum(target.values()) == pytest.approx(sum(sizes.values()))
    for r in rows:
        assert r.source_size == sizes[r.source]
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= max(100, 0.05 * wanted)
    assert mixing.mix_sources(docs.where("false")).count() == 0
    assert [r.taken for r in mixing.mix_sources(_docs(spark, [None, " "])).collect()] == [0, 0]


def test_mix_keeps_small_sources(spark):
    small = {"b": [10], "c": [20], "d": [70], "e": [130], "f": [200], "g": [3] * 40, "h": [0, 1, 0]}
    rows = [("a", 500)] * 400 + [(source, n) for source, sizes in small.items() for n in sizes]
    docs = _docs(spark, ["w " * n for _, n in rows], [source for source, _ in rows])
    for weights in [(1,), (1000, 1, 2, 3)]:
        taken, target, size = Counter(), {}, {}
        for r in mixing.mix_sources(docs, weights, shard_words=5000).collect():
            assert 0 <= r.taken <= 3 * r.size
            taken[r.source] += r.taken
            target[r.source], size[r.source] = r.target, r.source_size
        for source, wanted in target.items():
            assert abs(taken[source] - wanted) <= max(1, min(64, size[source] / 64))


def test_blocks_go_to_the_highest_quotients(spark):
    draw = random.Random(6)
    for trial in range(8):
        weights = [draw.choice([0.0, 5.0, draw.random() * 1000]) for _ in range(draw.randrange(1, 40))]
        seats = round(sum(weights) / draw.choice([1, 7, 64]))
        won = [0] * len(weights)
        for _ in range(seats):
            best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))
            won[best] += 1
        shards = spark.createDataFrame([("s", i, w) for i, w in enumerate(weights)], "_source string, _shard long, _weight double")
        dealt = {r["_shard"]: r["_blocks"] for r in mixing._deal_blocks(shards, seats, sum(weights)).collect()}
        assert [dealt[i] for i in range(len(weights))] == won


def test_targets_stop_at_three_times_the_source():
    assert mixing.capped_targets([10, 100, 0], [5, 2, 1], 3).tolist() == [30, 80, 0]


def test_simhash_groups_match_all_pairs(spark):
    draw = random.Random(7)
    base = [" ".join(f"w{draw.randrange(3000)}" for _ in range(draw.randrange(1, 400))) for _ in range(120)]
    texts = base + [t.replace("w1", "w2", 1) + " end" for t in base[:60]] + base[:20] + [None, "", "One  TWO", "one two", " \n"]
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(_docs(spark, texts)).collect()}
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)))
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= 2:
                    parent[i] = parent[j] = min(parent[i], parent[j])
        if all(parent[i] == parent[j] for i, a in enumerate(prints) for j in range(i) if (a ^ prints[j]).bit_count() <= 2):
            break
    assert [rows[i].bits & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == parent
    assert simhash.near_duplicate_groups(_docs(spark, [])).count() == 0


def test_vantage_shards_lose_no_pair(spark):
    random_bits = np.random.default_rng(1)
    points = random_bits.integers(0, 1 << 63, 3000, np.uint64)
    flips = np.uint64(1) << random_bits.integers(0, 64, 3000).astype(np.uint64)
    bits = np.unique(np.concatenate([points, points ^ flips, points[:50] ^ flips[:50] ^ np.uint64(3)]))
    frame = spark.createDataFrame([(i, b) for i, b in enumerate(bits.view(np.int64).tolist())], "id long, bits long")
    links = simhash.near_links(frame, 2, shard=400)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    for i in range(0, len(bits), 7):
        for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 2).tolist():
            assert found.get(i, i) == found.get(j, j)
    for r in links.collect():
        assert found[max(r.a, r.b)] <= min(r.a, r.b)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(7, x) for x in range(8, 60)] + [(60, 59), (5, 5), (200, 201), (200, 201)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in components.connected_components(frame).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(8, 61)}, 201: 200}
    assert components.connected_components(frame.where("false")).count() == 0


def test_url_verdicts_match_sql(spark):
    urls = ["http://Example.ORG/es/x?y", "https://m.example.org/en/12#z", "http://example.org", "http://a.com/fr/1", "http://com/de/", "x.com/fr/",
            None, "", "http://b.com:80/fr/", "ftp://u@x.org/", "http://notexample.org/es/", "HTTP://a.org://b.com/fr/", "http://a.com/fr\n/x", "http://a.com/fr/1"]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, table).select("page_id", "host", "path", "rule", "verdict")
    connection = duckdb.connect()
    connection.register("pages", pages.toPandas())
    connection.register("rules", table.toPandas())
    assert sorted(map(tuple, found.collect())) == connection.sql(URL_VERDICTS).fetchall()
    assert {r.verdict for r in url_filter.judge_urls(pages, table.where("false"), default="block").collect()} == {"block"}
    assert url_filter.judge_urls(pages.where("false"), table).count() == 0


def test_special_tokens_keep_their_spelling_and_memory_is_bounded():
    from tokenizers import Tokenizer
    from shelfstar.llm.encoding import WordEncoder
    path = jobs.word_tokenizer()
    library, own = Tokenizer.from_file(path), WordEncoder(path, most_words=20)
    texts = ["a <|EndOfText|> b", "<|endoftext|>", "X<|ENDOFTEXT|>y Foo", "Bar <|StartOfText|><|startoftext|>", None, " ".join(f"word{i}" for i in range(90))]
    for _ in range(3):
        ids, bounds = own.encode(pa.array(texts))
        assert len(own._ids) + len(own._older) <= 30
        for own_text, a, b in zip(texts, bounds, bounds[1:]):
            assert ids[a:b].tolist() == library.encode(own_text or "", add_special_tokens=False).ids


def test_long_texts_are_hashed_like_short_ones(monkeypatch):
    texts = pa.array(["one two " * 50 + "a" * 300 + " three", None, "two"])
    whole = text.split_words(text.text_bytes(texts))
    text._slice_powers.cache_clear()
    monkeypatch.setattr(text, "SLICE_BYTES", 16)
    assert (text.split_words(text.text_bytes(texts)).hash == whole.hash).all()
    text._slice_powers.cache_clear()
