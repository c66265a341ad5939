"""Text jobs against brute-force versions on small, partly odd rows. All texts are made up for the tests."""

import os
import re
import textwrap
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from glissade.llm import (
    host_reputation, license_digests, line_quality, nearest_vectors, packing, preference_format, quality_rules, simhash, source_mixture,
    toxic_segments,
)
from glissade.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, SIZE int, mix string, score string, tokens int"
GOOD = "the glider left the bay at dawn and measured the water for nine days before it came back with rope on its fin"


def documents(spark, rows):
    """Documents with extra columns whose names clash with the jobs' own."""
    return spark.createDataFrame([(i, t, s, 1, "m", "s", 2) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    rng = np.random.default_rng(5)
    words = ["sea", "salt", "Depth", "wing,", "buoy", "été", "x²", "σΑΣ", "don't", "<|endoftext|>", "42"]
    texts = [" ".join(rng.choice(words, n)) for n in (1, 2, 3, 40, 700, 5000)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    return [*rows, (3, texts[3], "b"), (3, texts[3], "b"), (7, None, None), (8, "", "a"), (9, " \n\t", "c"), (None, texts[2], "a"), (11, "a\x1cb c d", "c")]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("weights", [None, {"a": 3.0, "b": 1.0}])
def test_packing_holds_every_token_once(spark, odd_rows, tokenizer, weights):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokenizer)
    rows = packing.pack_documents(documents(spark, odd_rows), tokenizer, 64, 4, weights).collect()
    want = Counter()
    for i, t, _ in odd_rows:
        want[i, np.array(reference.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes()] += 1
    for doc in {i for i, _, _ in odd_rows}:
        texts = [(k, n) for (i, k), n in want.items() if i == doc]
        assert len(texts) == 1
        ids, copies = texts[0]
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert sum(r.length for r in own) * 4 == copies * len(ids)
        assert all(bytes(r.ids) == ids[4 * r.start : 4 * (r.start + r.length)] for r in own)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_every_letter_has_the_tokenizers_ids(tokenizer):
    """Each character that is spelled without the tokenizer's own normalising, alone and within words."""
    from tokenizers import Tokenizer

    reference, tokens = Tokenizer.from_file(tokenizer), packing.WordTokens(tokenizer)
    for c in map(chr, range(0x250)):
        for word in (c, f"{c}liyev", f"a{c}B", f"x{c}{c}"):
            if packing.PLAIN(word) and len(word.split()) == 1 and word == word.strip():
                want = reference.encode(word, add_special_tokens=False).ids
                assert np.frombuffer(tokens[word], f"<u{tokens.width}").tolist() == want, word
    assert packing.PLAIN("Élan ŠKODA") and not packing.PLAIN("Əliyev")


def test_windows_keep_source_shares():
    dealing = packing.Dealing([7000, 2000, 1000], None, 100)
    for k in range(100):
        taken = np.subtract(dealing.at_window(k + 1), dealing.at_window(k))
        assert taken.sum() == 100 and np.abs(taken - [70, 20, 10]).max() <= 2


@pytest.mark.parametrize("max_queues", [1000, 1])
def test_packing_follows_schedules_and_stored_order(spark, scratch, tokenizer, max_queues):
    """Source a falls from weight 3 to 1 while b rises from 1 to 3; the files' sizes are not in their order."""
    schedules = lambda names: [((0, 3), (1, 1)), ((0, 1), (1, 3))][: len(names)]
    rows = [(i, "sea " * (5 + 90 * (i % 600 > 500)), "ab"[i % 2]) for i in range(3000)]
    docs = documents(spark, rows)
    docs.repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/docs")
    stored = spark.read.parquet(f"{scratch}/docs")
    pieces = packing.pack_documents(stored, tokenizer, 64, 4, max_queues=max_queues, schedules=schedules).collect()
    pieces.sort(key=lambda r: (r.sequence_id, r.offset))
    total = sum(r.length for r in pieces)
    assert total == sum(len(t.split()) + 1 for _, t, _ in rows)
    seen, early = {0: [], 1: []}, [0, 0]
    for r in pieces:
        seen[r.doc_id % 2].append(r.doc_id)
        if r.sequence_id * 64 < total / 4:
            early[r.doc_id % 2] += r.length
    assert all(ids == sorted(ids) for ids in seen.values())
    assert abs(early[0] / sum(early) - 0.6875) < 0.02


def test_empty_tables(spark, tokenizer):
    docs, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert packing.pack_documents(docs, tokenizer).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert quality_rules.judge_quality(docs, labels).count() == 0
    assert source_mixture.mix_documents(docs, lambda names: [((0, 1), (1, 1))] * len(names)).count() == 0
    assert toxic_segments.score_toxicity(docs, toxic_segments.fit_toxic_model(docs, labels)).count() == 0
    assert line_quality.score_quality(docs, line_quality.fit_line_model(docs, labels)).count() == 0
    assert license_digests.find_licenses(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest_vectors(vectors, F.lit(True)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert host_reputation.judge_urls(pages, pages.select("url", F.lit(True).alias("good")), []).count() == 0
    turns = spark.createDataFrame([], "pair_id long, chosen boolean, turn long, role string, text string")
    assert preference_format.format_preferences(turns).count() == 0


def test_near_duplicates_equal_all_pairs(spark, odd_rows):
    rng = np.random.default_rng(3)
    base = rng.choice([f"w{i}" for i in range(300)], 200).tolist()
    near = [(100 + i, " ".join(base[:i] + ["new"] + base[i + 1 :]), "a") for i in range(0, 60, 2)]
    rows = odd_rows + near
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = [simhash.fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    low = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None)) for g in set(group)}
    want = Counter((rows[i][0], f"{prints[i]:016x}", low[group[i]]) for i in range(len(rows)))
    assert Counter(map(tuple, got)) == want
    kept = simhash.keep_one_of_each(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(low.values()))


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    """Different texts under one doc_id, repeated rows, and near copies without any doc_id."""
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice([f"w{i}" for i in range(500)], 80)) for _ in range(4)]
    rows = [(1, texts[0], "a"), (1, texts[1], "a"), (1, texts[2], "b"), (1, texts[2], "b"), (None, texts[3], "a"), (None, texts[3], "a"), (None, texts[0], "c")]
    kept = simhash.keep_one_of_each(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, texts.index(r.text)) for r in kept) == [(0, 3), (1, 0), (1, 1), (1, 2)]


def test_large_buckets_are_divided_without_losing_links(spark):
    prints = [0b1011 << 40 | i for i in range(64)]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3, bucket_rows=10)
    found = connected_components(links).collect()
    assert {r.node for r in found} == set(prints) - {min(prints)} and {r.component for r in found} == {min(prints)}


def test_rule_counts_equal_brute_force(spark, odd_rows):
    rows = odd_rows + [(50, GOOD + "\n" + GOOD + "\n#x", "a"), (51, ("one two three four five six seven eight nine " * 3), "a")]
    got = quality_rules.judge_quality(documents(spark, rows), spark.createDataFrame([(50,)], "doc_id long"))

    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed

    assert Counter(tuple(r)[:7] for r in got.collect()) == Counter((i, *count(t)) for i, t, _ in rows)


def test_mixture_meets_targets(spark, odd_rows):
    schedules = lambda names: [((0, 2 + i), (1, 2.0)) for i in range(len(names))]
    docs = documents(spark, odd_rows)
    planned = source_mixture.plan_mixture(docs, schedules)
    rows = planned.select("source", F.col(planned.columns[-1]).alias("m")).collect()
    for source in {r.source for r in rows}:
        own = [r.m for r in rows if r.source == source]
        assert sum(m.size for m in own) == own[0].source_size
        assert abs(sum(m.taken for m in own) - own[0].target) <= 0.5
        assert own[0].target <= 2 * own[0].source_size and all(m.taken <= 2 * m.size for m in own)
    mixed = source_mixture.mix_documents(docs, schedules)
    assert mixed.columns == docs.columns
    # Each time a document is taken, it is taken whole; what a source gives misses its target by half a document at most.
    given, texts = Counter(), {t for _, t, _ in odd_rows}
    for r in mixed.collect():
        assert r.text in texts
        given[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    for source in {r.source for r in rows}:
        own = [r.m for r in rows if r.source == source]
        assert abs(given[source] - own[0].target) <= max(m.size for m in own) / 2 + 0.5


def test_maximal_segments_equal_recursion():
    def brute(scores, at=0):
        spans = [(sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        top, i, j = max(spans, key=lambda s: (round(s[0], 9), -s[2] + s[1]))
        return brute(scores[:i], at) + [(at + i, at + j - 1, round(top, 6))] + brute(scores[j:], at + j)

    rng = np.random.default_rng(1)
    for _ in range(300):
        scores = np.where(rng.random(12) < 0.6, -0.5, rng.uniform(0.1, 2.0, 12)).tolist()
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        found = toxic_segments.maximal_segments(hits, -0.5)
        assert [(hits[a][0], hits[b][0], round(s, 6)) for a, b, s in found] == brute(scores)


def test_held_out_toxicity_and_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    learn = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    toxic = toxic_segments.score_toxicity(docs, toxic_segments.fit_toxic_model(docs, labels.where(learn)))
    good = line_quality.score_quality(docs, line_quality.fit_line_model(docs, labels.where(learn)))
    for scored, label in ((toxic, "toxic"), (good, "quality")):
        rows = scored.join(labels.where(~learn), "doc_id").select("score", label).collect()
        assert np.mean([(r.score >= 0.7) == (r[label] == 1) for r in rows]) > 0.95


def test_toxicity_knows_all_words_however_many(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.union(docs.limit(3)).checkpoint()
    scores, kept = [], []
    for in_memory in (100_000, 1):
        model = toxic_segments.fit_toxic_model(docs, labels, in_memory=in_memory)
        assert (model.terms is None) == (in_memory > 1)
        rows = toxic_segments.score_toxicity(docs, model).collect()
        scores.append(sorted((r.doc_id, round(r.score, 9), len(r.passages)) for r in rows))
        kept.append(sorted(r.doc_id for r in toxic_segments.keep_civil(docs, model).collect()))
    assert scores[0] == scores[1] and kept[0] == kept[1]
    assert 0 < len(kept[0]) < docs.count()


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 1, (300, 5)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 5), (None, [1.0] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0, 7, shard_rows=40, block_rows=4).collect()
    whole = np.floor(64 * vectors).astype(int)
    want = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_vector_search_opens_few_leaves_of_clustered_vectors():
    rng = np.random.default_rng(2)
    centres = rng.integers(-500, 500, (64, 8))
    points = np.repeat(centres, 100, axis=0) + rng.integers(-5, 6, (6400, 8))
    points[:300] = points[0]  # equal points, more than a leaf holds
    ids, asked = rng.permutation(6400), np.arange(0, 6400, 50)
    near, scores, visits = nearest_vectors.search_shard(ids, points, ids[asked], points[asked], np.full(len(asked), nearest_vectors.NOTHING), 5, leaf=50)
    for i, q in enumerate(asked):
        every = sorted((-int(points[q] @ p), int(v)) for p, v in zip(points, ids) if v != ids[q])[:5]
        assert [(-int(s), int(v)) for s, v in zip(scores[i], near[i])] == every
    leaves = sum(len(r) > 0 for r in nearest_vectors.median_tree(points, 50).rows)
    assert visits < len(asked) * leaves / 5


def test_one_long_text_does_not_widen_the_others():
    rng = np.random.default_rng(4)
    model = line_quality.LineModel(rng.normal(0, 1, 3 * line_quality.OWN), np.array([[0.5, -0.5], [-0.5, 0.5]]))
    texts = [rng.normal(0, 1, (n, 3 * line_quality.OWN)).astype(np.float32) for n in [3, 0, 40_000, 1, *range(2, 300)]]
    alone = [model.bad_lines([t])[0] for t in texts]
    tracemalloc.start()
    together = model.bad_lines(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
    for a, b in zip(alone, together):
        np.testing.assert_allclose(a, b, atol=1e-9)


def test_url_rules_and_reputation(spark):
    urls = ["http://A.com/x", "https://www.b.com", "http://m.bad.org/1", "http://m.bad.org/2?q", None, "no host", "http://new.org/#f"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("http://m.bad.org/9", False)] * 60 + [(f"http://h{i}.org/", True) for i in range(60)], "url string, good boolean")
    got = {r.page_id: r for r in host_reputation.judge_urls(pages, outcomes, [("allow", "com/"), ("block", "a.com/x")]).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(7)] == [
        ("a.com", "/x", "a.com/x", "block"), ("www.b.com", "", None, "allow"), ("m.bad.org", "/1", None, "block"),
        ("m.bad.org", "/2", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("new.org", "/", None, "allow"),
    ]


def test_registered_domains_follow_the_public_suffix_list(spark):
    want = {
        "www.shop.co.in": ("shop.co.in", "co.in"), "a.b.com.cn": ("b.com.cn", "com.cn"), "me.github.io": ("me.github.io", "github.io"),
        "x.y.example.com": ("example.com", "com"), "co.uk": ("co.uk", "co.uk"), "a.b.any.ck": ("b.any.ck", "any.ck"), "a.www.ck": ("www.ck", "ck"),
        "kawasaki.jp": ("kawasaki.jp", "jp"), "a.b.unlisted": ("b.unlisted", "unlisted"), "a.xn--55qx5d.cn": ("a.xn--55qx5d.cn", "xn--55qx5d.cn"),
        "localhost": ("localhost", "localhost"), "": ("", ""),
    }
    hosts = spark.createDataFrame([(h, 1, 0) for h in want], "host string, n long, good long")
    assert {r.host: (r.domain, r.suffix) for r in host_reputation.with_domains(hosts).collect()} == want


def test_licences_match_whatever_their_wording(spark):
    mit = dict(license_digests.KNOWN_LICENSES[:1])["MIT"]
    rows = [
        (1, "Copyright (c) 2020 Nobody\n\n" + mit.upper().replace(",", " ;"), "a"), (2, "Some text.\n * licensed under the apache licence version 2.0\nMore.", "a"),
        (3, mit + " And more.", "a"), (4, None, "a"), (5, "", "a"),
    ]
    got = {(r.doc_id, r.line, r.license) for r in license_digests.find_licenses(documents(spark, rows)).collect()}
    assert got == {(1, 0, "MIT"), (2, 2, "Apache-2.0")}


def test_full_licences_match_however_wrapped(spark):
    known = {}
    for name, text in license_digests.KNOWN_LICENSES:
        known[name] = max(known.get(name, ""), text, key=len)
    full = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "Unlicense", "CC0-1.0", "CC-BY-SA-4.0"]
    rows = [(i, known[name], "a") for i, name in enumerate(full)]
    want = {(i, name) for i, name in enumerate(full)}
    short = {"MIT": "MIT License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License", "ISC": "ISC License"}
    bodies = {name: text for name, text in reversed(license_digests.KNOWN_LICENSES) if len(text) > 500}
    for name, heading in short.items():
        for width in range(40, 100):
            lines = [textwrap.fill(x, width) for x in bodies[name].split("\n")]
            want.add((len(rows), name))
            rows.append((len(rows), "\n".join([heading, "", "Copyright (c) 2020, Nobody", "Copyright Nobody Else", "All rights reserved.", "", *lines]), "a"))
    found = license_digests.find_licenses(documents(spark, rows)).where("line = 0")
    assert {(r.doc_id, r.license) for r in found.collect()} == want


def test_preferences_share_their_prompt(spark):
    said = [(True, 0, "user", "hi"), (True, 1, "assistant", "hello"), (True, 1, "assistant", "hello"), (True, 2, "user", "and?"), (True, 3, "assistant", "yes")]
    other = [(False, *t[1:]) for t in said[:2]] + [(False, 2, "user", "and?"), (False, 3, "assistant", None)]
    turns = spark.createDataFrame([(1, *t) for t in said + other], "pair_id long, chosen boolean, turn long, role string, text string")
    (row,) = preference_format.format_preferences(turns).collect()
    assert row.prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nand?<|end|>\n"
    assert [row.chosen[a:b] for a, b in row.chosen_trained] == ["yes<|end|>"]
    assert [row.rejected[a:b] for a, b in row.rejected_trained] == ["<|end|>"]


def test_long_preferences_are_one_row(spark):
    turns = [(True, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(150)]
    other = [(False, i, role, text if i < 100 else text + "?") for _, i, role, text in turns]
    table = spark.createDataFrame([(1, *t) for t in turns + other], "pair_id long, chosen boolean, turn long, role string, text string")
    (row,) = preference_format.format_preferences(table).collect()
    assert row.prompt.count("<|end|>") == 100 and row.chosen.count("<|end|>") == 50
    assert [row.rejected[a:b] for a, b in row.rejected_trained] == [f"t{i}?<|end|>" for i in range(101, 150, 2)]
