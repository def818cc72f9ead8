"""Each corpus operator against a brute-force version on small rows with odd cases among them."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from corpora import SCHEMA, documents, odd_texts, prose, rows

from cadlake.llm import archive, decontamination, exact_dedup, language_model, license_scan
from cadlake.llm import mixing, personal_data, sharding, simhash, toxicity
from cadlake.llm.boosting import BoostedTrees, Isotonic
from cadlake.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
fold = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, odd_texts()).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_follow_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(139, 150), (150, 139), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    got = {r.node: r.component for r in found.collect()}
    assert got == {i: 0 for i in range(1, 31)} | {i: 100 for i in [*range(101, 140), 150]}


def test_bk_tree_finds_what_a_scan_finds():
    rng = np.random.default_rng(1)
    values = [int(v) for v in rng.integers(0, 2**12, 300)]
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for q in values[:50]:
        assert sorted(tree.near(q, 2)) == [i for i, v in enumerate(values) if (v ^ q).bit_count() <= 2]


def test_near_duplicates_equal_all_pairs(odd):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(odd).collect()}
    prints = {}
    for i, text in enumerate(odd_texts()):
        words = WORD.findall(fold(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i, p in prints.items():
            group[i] = min(group[j] for j, q in prints.items() if (p ^ q).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == group


def test_one_row_of_each_near_duplicate_group_stays(spark, odd):
    groups = {r.component_id for r in simhash.near_duplicate_groups(odd).collect()}
    again = odd.union(odd.where("doc_id < 5")).union(spark.createDataFrame([(None, *rows(["x"])[0][1:])], SCHEMA))
    kept = simhash.keep_one_per_group(again)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(groups)
    assert kept.where("doc_id IS NULL").count() == 1


def test_different_texts_under_one_id_all_stay(spark):
    texts = [prose(i, 80) for i in range(4)]
    more = [(1, *rows([t])[0][1:]) for t in (texts[0], texts[1], texts[2], texts[2])]
    kept = simhash.keep_one_per_group(documents(spark, [texts[0]], more))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(0, texts[0]), (1, texts[1]), (1, texts[2])])


def test_exact_duplicates_equal_grouping(spark, odd):
    more = rows(["two\twords", None, "same"] + ["same"] * 300, first=1000)
    docs = odd.union(spark.createDataFrame([*more, (None, *more[-1][1:])], SCHEMA))
    texts = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.select("doc_id", "text").collect()]
    groups = defaultdict(list)
    for i, text in texts:
        groups[text].append(i)
    want = Counter()
    for i, text in texts:
        keep = min(x for x in groups[text] if x is not None)
        want[i, keep, len(groups[text]), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want


def test_benchmark_hits_equal_a_plain_search(spark, odd):
    passage = prose(3, 60).split()
    items = [
        ("7", " ".join(passage[5:20])), ("10", " ".join(passage[18:40]).upper()), ("9", "Two, WORDS!"), ("1", "one"), ("4", ""),
        ("5", None), ("6", prose(5000, 30)), ("7", " ".join(passage[5:20])),
    ]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
    for part_words in (2_000_000, 8):
        got = {r.doc_id: r.hits for r in decontamination.with_hits(odd, benchmark, "hits", part_words=part_words).collect()}
        for i, text in enumerate(odd_texts()[:7] + odd_texts()[10:20]):
            i = i if i < 7 else i + 3
            words, hit, found = split(text), set(), set()
            for item, body in items:
                body = split(body)
                size = min(10, len(body))
                windows = {tuple(body[k : k + size]) for k in range(len(body) - size + 1)} if body else set()
                for k in range(len(words) - size + 1):
                    if tuple(words[k : k + size]) in windows:
                        hit |= set(range(k, k + size))
                        found.add(item)
            assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(words), len(hit), sorted(found))
    clean = decontamination.drop_contaminated(odd, benchmark)
    assert clean.columns == odd.columns and clean.count() == sum(not h.n_hit for h in got.values())


def test_targets_follow_the_weights_up_to_their_limit(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 300, "d": 0}
    docs = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(docs.select("source", "size")).collect()}
    names = ["a", "b", "c", "d", None]
    weights = dict(zip(names, [5, 2, 1, 5, 2], strict=True))
    targets, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            break
        for s in over:
            targets[s] = 2.0 * sizes[s]
            left -= targets[s]
        free -= over
    assert got == pytest.approx(targets | share)


def test_mix_takes_whole_and_hashed_copies(odd):
    sizes = mixing.sized(odd)
    plan = mixing.mix_plan(sizes)
    rows = mixing.with_copies(sizes, plan, "mix").collect()
    by_source = defaultdict(int)
    for r in rows:
        assert r.size == len(WORD.findall(odd_texts()[r.doc_id] or "")) and 0 <= r.mix.copies <= 2
        by_source[r.source] += r.size * r.mix.copies
    assert len(rows) == len(odd_texts()) and sum(by_source.values()) > 0
    mixed = mixing.mixed(odd)
    copies = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    assert mixed.columns == odd.columns and copies == Counter({r.doc_id: r.mix.copies for r in rows if r.mix.copies})


@pytest.mark.parametrize("bits", [1, 3])
def test_the_curve_visits_every_point_by_single_steps(bits):
    points = np.stack(np.meshgrid(*[np.arange(2**bits)] * 3), axis=-1).reshape(-1, 3)
    index = sharding.hilbert_index(points, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_equal_runs_of_the_curve(odd):
    got = sharding.assign_shards(odd.union(odd.where("doc_id = 3")), shards=7).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(odd_texts()) + 1 and set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(7):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sizes[shard]))
    ordered = sorted(got, key=lambda r: (r.shard, r.slot))
    assert [r.curve for r in ordered] == sorted(r.curve for r in got)
    for r in got:
        data = (odd_texts()[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    written = sharding.in_shards(odd, shards=7)
    assert written.columns == [*odd.columns, "shard"]
    assert {r.doc_id: r.shard for r in written.collect()} == {r.doc_id: r.shard for r in sharding.assign_shards(odd, 7).collect()}


def test_trees_and_calibration_recover_a_rule():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 1] > 0.3)).astype(float)
    margin = BoostedTrees(rounds=30).fit(x[:3000], y[:3000]).margin(x[3000:])
    assert ((margin > 0) == y[3000:]).mean() > 0.97
    shares = Isotonic().fit(margin, y[3000:]).map(np.linspace(-9, 9, 50))
    assert (np.diff(shares) >= 0).all() and shares[0] < 0.1 and shares[-1] > 0.9


def test_toxicity_learns_and_copes_with_few_labels(spark, odd, none):
    insults = ["blork", "Zrunk", "you gnarf"]  # made-up insults
    texts = [prose(i, 50) + (f" {insults[i % 3]} " if i % 4 == 0 else " ") + prose(i + 900, 20) for i in range(400)]
    docs = documents(spark, [*texts, None, "", "blork"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None), (402, 0)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score(model, F.col("text"), docs).alias("s")).collect()}
    right = [(scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400)]
    assert sum(right) >= 95 and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.drop_toxic(odd, labels.where("false")).count() == odd.count()
    assert toxicity.drop_toxic(none, labels).count() == 0


def test_no_lexicon_learns_from_its_own_fold(spark):
    # Made-up words; each fold has an insult of its own beside the common one.
    rows = [(f"plain words {i}", 0, i % toxicity.FOLDS) for i in range(80)]
    rows += [(f"grumpf insult{'abcd'[fold]}", 1, fold) for fold in range(toxicity.FOLDS) for _ in range(10)]
    lexicons = toxicity.learn_lexicons(spark.createDataFrame(rows, "text string, toxic int, fold int"))
    assert len(lexicons) == toxicity.FOLDS + 1
    for fold, lexicon in enumerate(lexicons):
        known = {f"insult{'abcd'[k]}" for k in range(toxicity.FOLDS)} & lexicon.terms.keys()
        assert known == {f"insult{'abcd'[k]}" for k in range(toxicity.FOLDS) if k != fold} and "grumpf" in lexicon.terms


@pytest.mark.parametrize("text", ["¡Blork!", "«blork»", "„Blork“", "“blork”", "‘blork’", "a\u00a0blork\u00a0b", "blork—b"])
def test_words_end_at_signs_beyond_ascii(text):
    assert "blork" in toxicity.terms_of(text)  # a made-up insult
    assert {"you", "naïve", "nai\u0308ve"} <= toxicity.terms_of("you’re naïve nai\u0308ve")


def test_language_model_is_a_distribution_and_beats_word_counts(spark):
    docs = documents(spark, [*(prose(i, 120, vocabulary=80).replace("w", "wv"[i % 2]) for i in range(150)), None, "", "Never seen words"])
    train = F.col("doc_id") % 5 != 0
    got = {r.doc_id: r for r in language_model.log_likelihoods(docs, train).collect()}
    texts = [r.text for r in docs.orderBy("doc_id").select("text").collect()]
    counts = Counter(w for i, text in enumerate(texts) if i % 5 for w in [*WORD.findall(fold(text)), " "])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = [*WORD.findall(fold(text)), " "]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert sum(got[i].score - got[i].base_score for i in range(0, 150, 5)) > 0


def test_language_model_learns_from_long_documents(spark):
    # Each word follows from the one before, which word counts alone can't tell.
    docs = documents(spark, [" ".join(f"word{(i + k) % 9}" for k in range(9_000)) for i in range(12)])
    got = language_model.log_likelihoods(docs, F.col("doc_id") < 10).where("doc_id >= 10").collect()
    assert len(got) == 2 and all(r.score > r.base_score / 2 for r in got)


def test_first_word_probabilities_add_up_to_one():
    words = [(b"w%d" % i, 5000 - i, i % 8) for i in range(1500)] + [(language_model.END, 3000, 0)]
    words.sort(key=lambda w: (-w[1], w[0]))
    known = sum(n for _, n, _ in words)
    model = language_model.LanguageModel(words, known + 500, len(words) + 100, [[b"w1", b"w2", language_model.END]] * 40)
    scores = model.score([np.array([i], dtype=np.int32) for i in range(len(words) + 1)])
    # The last score is that of all words outside the vocabulary together.
    assert sum(10**s for s in scores) == pytest.approx(1, abs=1e-4)


def test_tokens_are_lower_case_words_and_one_end():
    texts = ["", "  ", "A b", " \tÄ\x0b\x0cB\r\n", "one", "a\u00a0b  c ", "x" * 5000]
    words, sizes = language_model.tokens_of(pa.array(texts))
    expected = [[*(w.encode() for w in WORD.findall(fold(t))), language_model.END] for t in texts]
    assert [w for own in expected for w in own] == words.to_pylist() and sizes.tolist() == [*map(len, expected)]


def test_words_of_each_text_are_counted_before_they_are_looked_up():
    words = pa.array([b"b", b"a", b"b", b"b", b"c"], pa.large_binary())
    found = language_model._counted(words, np.array([1, 1, 1, 3, 3]), 5).to_pylist()
    assert [{r["word"]: r["n"] for r in own} for own in found] == [{}, {b"a": 1, b"b": 2}, {}, {b"b": 1, b"c": 1}, {}]
    assert language_model._counted(words[:0], np.array([], dtype=np.int64), 2).to_pylist() == [[], []]


def test_gradient_follows_the_loss():
    random = np.random.default_rng(3)
    network = language_model.GatedNetwork(inputs=12, classes=5, inner_classes=2, hidden=6)
    for weights in network.weights.values():
        weights += random.normal(0, 0.4, weights.shape).astype(np.float32)
    inputs, classes = random.integers(0, 12, (7, 4)), random.integers(0, 5, (7, 4))
    words = np.where(classes < 2, random.integers(0, 32, (7, 4)), -1)
    fresh = random.random((7, 4)) < 0.2
    classes[5:, 1] = words[5:, 1] = -1  # a lane that ends early
    start = random.normal(0, 0.3, (6, 4)).astype(np.float32)

    def loss() -> float:
        state, total = start, 0.0
        for t in range(7):
            state = network.step(network.read(inputs[t]), state * ~fresh[t])[2]
            there = classes[t] >= 0
            total -= network.log_shares(state[:, there], classes[t][there], words[t][there]).sum()
        return total

    gradient, _ = network.gradient(inputs, classes, words, fresh, start)
    for name, weights in network.weights.items():
        steepest = np.argsort(-np.abs(gradient[name]).ravel())[:8]
        for place in [*steepest, *random.integers(0, weights.size, 8)]:
            old, ends = weights.flat[place], []
            for step in (0.01, -0.01):
                weights.flat[place] = old + step
                ends.append(loss())
            weights.flat[place] = old
            assert gradient[name].flat[place] == pytest.approx((ends[0] - ends[1]) / 0.02, rel=0.02, abs=0.01), name


def test_state_is_carried_and_lanes_do_not_mix():
    words = [(b"w%d" % i, 500 - i, 0) for i in range(100)]
    model = language_model.LanguageModel(words, 50_000, 100, [[b"w%d" % (i % 7) for i in range(300)]] * 8)
    texts = [np.array([k * i % 100 for i in range(1 + 97 * k)], dtype=np.int32) for k in range(9)]
    together, alone = model.score(texts * 40)[:9], [model.score([t])[0] for t in texts]
    assert together == pytest.approx(alone, rel=1e-4)


def test_archive_gives_back_every_record(spark, tmp_path):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1", "<p>a</p>"]
    pages = spark.createDataFrame([(10 - i, f"http://x/{i}\r\n" if i else None, h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, digest int")
    archive.write_archive(pages, f"{tmp_path}/a", "2024-01-01T00:00:00Z")
    records = archive.read_archive(spark, f"{tmp_path}/a")
    kind, refers = archive.header_field("WARC-Type").alias("kind"), archive.header_field("WARC-Refers-To").alias("refers")
    digest = archive.header_field("WARC-Payload-Digest").alias("sha1")
    got = {r.page_id: r for r in records.select("*", kind, refers, digest, archive.record_bytes(records).alias("record")).collect()}
    for i, h in enumerate(html):
        payload, r = (h or "").encode(), got[10 - i]
        first = min(10 - k for k, x in enumerate(html) if (x or "") == (h or ""))
        assert bytes(r.payload) == payload and r.sha1 == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.kind, r.refers) == (("response", None) if first == 10 - i else ("revisit", f"<urn:page:{first}>"))
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"\nContent-Length: (\d+)", head)[1]) == len(body)
    archive.export_warc(records, f"{tmp_path}/w")
    written = b"".join(p.read_bytes() for p in sorted((tmp_path / "w").glob("part-*")))
    assert sorted(written) == sorted(b"".join(bytes(r.record) + b"\r\n\r\n" for r in got.values()))


def test_passages_with_the_same_end_are_told_apart():
    items = [(str(i), f"item {i} is one of the") for i in range(3000)] + [("twin", "item 7 is one of the")]
    (table,) = decontamination.search_tables(items, 10)
    words = decontamination.words_of(b"Here item 7 is one of the many, and item 9999 is one of the rest: item 2999 is one of the")
    assert list(table.find(words)) == [(1, {"7", "twin"}), (16, {"2999"})]


def test_personal_data_by_form_and_by_context(spark, odd):
    # Addresses and numbers are made up.
    texts = [
        "𝐀 mail a.b@c.example.org%d@e.fg, x@y@z.com; 1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "4111 1111 1111 1111 or 4111-1111-1111-1112",
        "+1 (555) 010-9999 +12", "a@" * 3000 + "b.c", "1-" * 20_000 + "1", "x" * 200_000,
        *(f"{prose(i, 9)} my contact is u{i}@mail.example now {prose(i, 5)}" for i in range(12)), "well my contact is agent-00731 now bye",
    ]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {
            "email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15,
        }[kind]

    for i, text in enumerate(texts):
        if i == 5:  # a plain search would take very long on it
            assert got[i] == []
            continue
        want = [(k, m.start(), m.end(), m[0]) for k, form in forms.items() for m in re.finditer(form, text) if holds(k, m[0])]
        assert [tuple(s) for s in got[i] if s.kind != personal_data.CONTEXT_KIND] == want
    assert [s.value for s in got[len(texts) - 1]] == ["agent-00731"]
    assert personal_data.find_personal_data(odd).count() == len(odd_texts())


def test_context_finds_identifiers_of_any_form_but_no_plain_words(spark):
    # Addresses and names are made up.
    hidden = ["jdoe_home", "AB1234", "@jane_doe", "4711", "agent-07", "jane.doe(at)mail.example"]
    known = [f"{prose(i, 9)} my contact is u{i}@mail.example now {prose(i, 5)}" for i in range(30)]
    texts = [*known, *(f"well my contact is {h}, bye" for h in hidden), *(f"well my contact is {w} bye" for w in ("unknown", "well-known.", "(none)"))]
    texts += [f"{prose(i, 5)} in the year {h} {prose(i, 5)}" for i, h in enumerate(hidden)]
    got = {r.doc_id: [s.value for s in r.spans if s.kind == personal_data.CONTEXT_KIND] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [[]] * 30 + [[h] for h in hidden] + [[]] * 9


def test_license_notices_are_verified(spark, odd):
    texts = [f"{prose(i, i)} {text} {prose(i + 1, 7)}" for i, (_, text) in enumerate(license_scan.NOTICES)]
    half = " ".join(license_scan.NOTICES[1][1].split()[:12])
    docs = documents(spark, [*texts, half, "the MIT License.", None])
    got = [[x.license for x in r.licenses] for r in license_scan.find_licenses(docs, license_scan.notices(spark)).orderBy("doc_id").collect()]
    assert got[-3:] == [[], [], []]
    assert all(name in found for (name, _), found in zip(license_scan.NOTICES, got, strict=False))
    assert license_scan.find_licenses(odd, license_scan.notices(spark)).where("size(licenses) > 0").count() == 0


def test_license_notices_are_found_after_any_word(spark):
    texts = [f"{start}License\nReleased under the MIT License." for start in ("", "The ", "See the ", "Read about the ")]
    got = license_scan.find_licenses(documents(spark, texts), license_scan.notices(spark)).collect()
    assert [[x.license for x in r.licenses] for r in got] == [["MIT"]] * 4


def test_versions_of_a_license_are_told_apart(spark):
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form "
        "must reproduce it in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY"
    )
    texts = [gnu.format(2), gnu.format(3), bsd.format(""), bsd.format("3. Neither the name of the holder may be used. ")]
    got = license_scan.find_licenses(documents(spark, texts), license_scan.notices(spark)).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in got] == [["GPL-2.0"], ["GPL-3.0"], ["BSD-2-Clause"], ["BSD-3-Clause"]]


def test_common_licenses_are_known(spark):
    texts = {
        "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1", "ISC": "Released under the ISC License.",
        "CC0-1.0": "Published under the CC0 1.0 Universal dedication", "CC-BY-NC-SA-3.0": "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported",
        "Unlicense": "This is free and unencumbered software released into the public domain.", "EPL-2.0": "Eclipse Public License v2.0",
    }
    got = license_scan.find_licenses(documents(spark, [*texts.values()]), license_scan.notices(spark)).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in got] == [[name] for name in texts]


def test_empty_tables_give_empty_results(spark, none):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (
        simhash.near_duplicate_groups(none), simhash.keep_one_per_group(none), exact_dedup.exact_duplicates(none),
        decontamination.drop_contaminated(none, items), mixing.mixed(none), sharding.assign_shards(none), sharding.in_shards(none),
        toxicity.drop_toxic(none, labels), language_model.log_likelihoods(none, F.lit(True)), personal_data.find_personal_data(none),
        license_scan.find_licenses(none, license_scan.notices(spark)),
    ):
        assert result.count() == 0
