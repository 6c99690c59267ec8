"""Corpus operators against brute-force versions, exact round trips and planted cases.

All texts, labels, URLs and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwise.llm import (
    byte_pair,
    components,
    decontaminate,
    language,
    matching,
    near_copies,
    repeats,
    similar_vectors,
    texts,
    token_counts,
    toxicity,
    url_filter,
)

DOCS = "doc_id long, text string"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "É é", "  two   spaces ", "x" * 3000, "Tab\tand\r\nline", "漢字 🙂"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_words(rng, count, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count))


def root_of(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_words_equal_the_patterns():
    column = pa.array(ODD_TEXTS + ["Don't STOP, now-or never 3 ", "ÀB"])
    for letters_only, pattern in ((False, SPACED), (True, texts.LETTER_WORD)):
        words = texts.split_words(column, letters_only)
        found = words.vocabulary.take(pa.array(words.codes)).to_pylist()
        for i, text in enumerate(column.to_pylist()):
            assert found[words.bounds[i] : words.bounds[i + 1]] == pattern.findall(lowered(text))


def test_tokens_equal_the_library_and_decode_exactly(spark):
    path = byte_pair.default_vocabulary()
    library = Tokenizer.from_file(path)
    rng = random.Random(1)
    parts = ["a", "the", "ing", " ", "  ", "\n", "'s", "é", "12", "!!", "<|endoftext|>", " ", "🙂", "aaaa", "\x1c"]
    rows = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(rows)), DOCS).withColumn("ids", F.lit("clash"))
    decoded = {r.doc_id: r for r in byte_pair.decode(byte_pair.encode(docs, path), path).collect()}
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    for i, text in enumerate(rows):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert decoded[i].ids == expected and counted[i] == len(expected)
        assert decoded[i].decoded == library.decode(expected, skip_special_tokens=False)


def test_url_rules_equal_a_plain_search(spark):
    hosts = ["a.org", "example.org", "WWW.Example.ORG", "org", "x.com", "", "norg", "b.example.org:80"]
    paths = ["", "/", "/es/1", "/en/17?x=/es/", "/fr/", "/de/#a", "/en/2"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] * 2 + [None, "", "no-scheme/es/", "://org/"]
    rules = [*url_filter.CRAWL_RULES, ("org", "/", "allow"), (None, "/", "block")]
    frame = spark.createDataFrame(list(enumerate(urls)), "id long, url string")
    judged = url_filter.judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string"))
    found = {r.id: r for r in judged.collect()}
    for i, url in enumerate(urls):
        parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [
            (len(h + p), h + p, v)
            for h, p, v in url_filter.CRAWL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, rule, verdict)
    assert {r.verdict for r in url_filter.judge_urls(frame, frame.sparkSession.createDataFrame(
        [], "host string, path string, verdict string")).collect()} == {"allow"}


def test_maximal_segments_equal_the_recursive_definition():
    def expected(scores, start=0):
        best = max(
            ((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
            default=(0, 0, 0),
        )
        if best[0] <= 0:
            return []
        a = -best[2]
        b = a - best[1]
        return [*expected(scores[:a], start), (start + a, start + b), *expected(scores[b:], start + b)]

    rng = random.Random(3)
    for _ in range(200):
        # Sums of distinct powers have no ties.
        scores = [rng.choice([-1, 1]) * (rng.randint(1, 5) + 2.0 ** -(i + 3)) for i in range(rng.randint(0, 9))]
        found = [(a, b) for a, b, _ in toxicity.maximal_segments(np.array(scores, float))]
        assert found == expected(scores)


def test_toxic_documents_are_found(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = made_words(rng, 60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = "zzinsult" + rng.choice(["", "o", "as", "er"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    known = spark.createDataFrame(rows, f"{DOCS}, toxic int")
    lexicon = toxicity.fit(known.filter("doc_id < 400"))
    found = toxicity.score(known.withColumn("score", F.lit(9)), lexicon).filter("doc_id >= 400").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) and 0 <= r.score <= 1 for r in found)
    toxic = next(r for r in found if r.toxic)
    assert "zzinsult" in "".join(toxic.text[p.start : p.end] for p in toxic.passages)
    odd = spark.createDataFrame(list(enumerate(ODD_TEXTS)), DOCS)
    assert all(r.score < 0.5 for r in toxicity.score(odd, lexicon).collect())
    unlabelled = toxicity.fit(known.withColumn("toxic", F.lit(None).cast("int")))
    assert all(r.score < 0.5 for r in toxicity.score(odd, unlabelled).collect())


@pytest.mark.parametrize("clean_every", [2, 5])
def test_clean_texts_stay_clean_if_most_labelled_ones_are_toxic(spark, clean_every):
    rng = random.Random(14)
    rows = [(i, made_words(rng, 60) + " zzinsult" * (i % clean_every > 0), int(i % clean_every > 0)) for i in range(400)]
    known = spark.createDataFrame(rows, f"{DOCS}, toxic int")
    found = toxicity.score(known, toxicity.fit(known)).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in found)


def test_languages_of_unseen_words(spark):
    rng = random.Random(5)
    letters = {"xx": "abcdeé", "yy": "efghij"}
    rows = [(i, made_words(rng, 30, letters[x]), x) for i in range(200) for x in [rng.choice(["xx", "yy"])]]
    docs = spark.createDataFrame(rows, f"{DOCS}, lang string")
    model = language.fit(docs.filter("doc_id < 150"))
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in language.identify(docs, model).collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 — 34"), (4, "abba")], DOCS)
    assert [r.lang_pred for r in language.identify(odd, model).orderBy("doc_id").collect()] == ["und"] * 3 + ["xx"]
    nothing = language.fit(docs.filter("false"))
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}


def test_byte_probabilities_sum_to_one_and_base_is_exact(spark):
    rng = random.Random(6)
    rows = [(i, made_words(rng, 40, "abc")) for i in range(60)] + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, DOCS)
    model = matching.fit(docs.filter("doc_id % 7 != 2"))
    for context in (b"\n\n\n\n\n", b"b ab ", b"zz ca", b"zzzzz"):
        keys = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert math.isclose((10 ** matching.log_probabilities(keys, model.trie)).sum(), 1, rel_tol=1e-3)
    tokens = {i: [*SPACED.findall(lowered(t)), "\n"] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i % 7 != 2 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    for r in matching.score(docs, model).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert r.score < 0


@pytest.mark.parametrize("share", [0.0, 1e-3, 2.0])
def test_rare_contexts_count_as_much_as_frequent_ones(spark, monkeypatch, share):
    monkeypatch.setattr(matching, "CONTEXT_SHARE", share)
    rng = random.Random(16)
    docs = spark.createDataFrame([(i, made_words(rng, 40, "abcdé")) for i in range(80)], DOCS)
    counts = Counter()
    keys = {}
    for r in docs.collect():
        data = b"\n" * 5 + r.text.encode() + b"\n"
        keys[r.doc_id] = [int.from_bytes(data[a : a + 6], "big") for a in range(len(data) - 5)]
        if r.doc_id < 60:
            counts.update(keys[r.doc_id])
    orders = []
    for order in range(6):
        cut = Counter()
        for key, times in counts.items():
            cut[key % 256 ** (order + 1)] += times
        orders.append((np.array(sorted(cut), np.uint64), np.array([cut[k] for k in sorted(cut)])))
    whole = matching.build_trie(orders)
    for r in matching.score(docs, matching.fit(docs.filter("doc_id < 60"))).collect():
        expected = matching.log_probabilities(np.array(keys[r.doc_id], np.uint64), whole).sum()
        assert math.isclose(r.score, expected, rel_tol=1e-5)


@pytest.mark.parametrize("shortest, part", [(1, 8 << 20), (10, 8 << 20), (1, 150)])
def test_benchmark_phrases_equal_a_plain_search(spark, monkeypatch, shortest, part):
    monkeypatch.setattr(decontaminate, "PART_BYTES", part)
    rng = random.Random(7)
    pick = lambda n: " ".join(rng.choices("aa bb cc Dd ee".split(), k=n))
    items = [(i, pick(rng.randint(shortest, 14))) for i in range(12)] + [(90, None), (91, ""), (3, "aa bb cc")]
    rows = [(i, pick(rng.randint(0, 300)).replace(" ", rng.choice([" ", ", ", "\n"]))) for i in range(80)]
    rows += [(200 + i, t) for i, t in enumerate(ODD_TEXTS)] + rows[:3]
    phrases = {}
    for item, text in items:
        words = texts.LETTER_WORD.findall(lowered(text))
        for a in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[a : a + 10]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS).withColumn("spans", F.lit(1))
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert len(found) == len(rows)
    for r in found:
        words, hits, held = texts.LETTER_WORD.findall(lowered(r.text)), set(), set()
        for phrase, owners in phrases.items():
            for a in range(len(words) - len(phrase) + 1):
                if tuple(words[a : a + len(phrase)]) == phrase:
                    hits |= set(range(a, a + len(phrase)))
                    held |= owners
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hits), sorted(held))
        assert sum(len(texts.LETTER_WORD.findall(r.text[s.start : s.end])) for s in r.spans) == len(hits)


def test_repeated_passages_go_from_later_documents(spark):
    rng = random.Random(8)
    rows, passages = [], [made_words(rng, rng.randint(55, 70)) for _ in range(40)]
    for i, passage in enumerate(passages):
        for k in range(2):
            space = rng.choice([" ", "\n"])
            rows.append((2 * i + k, made_words(rng, 50) + space + passage + space + made_words(rng, 50)))
    clean = [(1000 + i, made_words(rng, 150)) for i in range(40)] + [(2000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows + clean, DOCS)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    before = dict(rows + clean)
    assert all(found[i].text == before[i] and not found[i].removed for i, _ in clean)
    for i in range(len(passages)):
        assert found[2 * i].text == before[2 * i]
        later = found[2 * i + 1]
        assert later.removed and passages[i] not in later.text
        assert all(before[2 * i + 1][s.start : s.end] in passages[i] for s in later.removed)


def test_short_repeated_lines_go_whatever_their_length(spark):
    rng = random.Random(18)
    own = [[made_words(rng, 30) for _ in range(3)] for _ in range(4)]
    short, verse = made_words(rng, 3), [made_words(rng, 5) for _ in range(14)]
    other_lines = " ".join(verse).replace(" ", "\n")
    rows = [
        (0, "\n".join([own[0][0], short, own[0][1], *verse, own[0][2]])),
        (1, "\n".join([own[1][0], short.upper(), own[1][1], short, own[1][2]])),
        (2, "\n".join([own[2][0], *verse, own[2][1], own[2][2]])),
        (3, "\n".join([own[3][0], other_lines, own[3][1], own[3][2]])),
    ]
    found = {r.doc_id: r.text for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[0] == rows[0][1]
    assert found[1] == "\n".join(own[1]) and found[2] == "\n".join(own[2])
    assert all(line in found[3] for line in own[3])
    assert len(found[3].split()) <= 90 + 25  # words at the edges may stay


def test_every_repeated_passage_of_fifty_words_is_found(spark):
    rng = random.Random(28)
    passages = [made_words(rng, 50) for _ in range(400)]
    rows = [
        (1000 * k + i, " ".join([made_words(rng, 20), passage, made_words(rng, 20)]))
        for i, passage in enumerate(passages)
        for k in range(2)
    ]
    found = {r.doc_id: r.text for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i] == text for i, text in rows if i < 1000)
    assert max(len(found[1000 + i].split()) for i in range(len(passages))) <= 40 + 2 * (repeats.STRETCH - 1)


@pytest.mark.parametrize("block", [1_000_000, 400])
def test_near_copies_equal_all_comparisons(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    rng = random.Random(9)
    rows = [(i, made_words(rng, rng.randint(1, 60))) for i in range(60)] + [(500 + i, t) for i, t in enumerate(ODD_TEXTS)]
    base = made_words(rng, 80).split()
    for i in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(80)] = made_words(rng, 1)
        rows.append((100 + i, " ".join(words).upper() if i % 2 else " \n".join(words)))
    sets = {}
    for i, text in rows:
        words = SPACED.findall(lowered(text))
        sets[i] = {tuple(words[a : a + 4]) for a in range(max(1, len(words) - 3))} if words else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]]
    links = [p for p in pairs if 100 * len(sets[p[0]] & sets[p[1]]) >= 80 * len(sets[p[0]] | sets[p[1]])]
    roots = root_of(links, sets)
    found = near_copies.near_copies(spark.createDataFrame(rows, DOCS), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), roots[i], roots[i] == i) for i, s in sets.items()
    }


def test_unrelated_texts_that_share_a_band_are_told_apart():
    rng = random.Random(12)
    words = made_words(rng, 300).split()
    column = pa.array([" ".join(words), " ".join(words[:280]), " ".join(words[:150]), made_words(rng, 300)])
    hashes, bounds = near_copies.shingle_sets(column, 4)
    _, signatures = near_copies.band_keys(hashes, bounds)
    pairs = pa.table({
        "node": [1, 2, 3],
        "least": [0, 0, 0],
        "signature": [s.tobytes() for s in signatures[1:]],
        "other": [signatures[0].tobytes()] * 3,
    })
    kept = pa.Table.from_batches(near_copies._agreeing(iter(pairs.to_batches())))
    assert kept.column("node").to_pylist() == [1]


def test_columns_of_any_name_stay(spark):
    text = made_words(random.Random(13), 60)
    names = ["n_hit", "Items", "spans", "_id", "_repeated", "repeated"]
    docs = spark.createDataFrame([(i, text) for i in (1, 2)], DOCS).select("*", *(F.lit(7).alias(n) for n in names))
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    for result in (decontaminate.remove_leaks(docs, benchmark), repeats.remove_repeats(docs)):
        found = {r.doc_id: r for r in result.collect()}
        assert all(found[i][n] == 7 for i in (1, 2) for n in names)
        assert found[2].text == ""


def test_vector_links_equal_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.15).tolist(), i % 3) for i in range(600)]
    rows += [(700 + i, rows[5][1], rows[5][2]) for i in range(5)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(800 + i, v, 1) for i, v in enumerate(odd)] + [(900, rows[5][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    good = [r for r in rows[:605]]
    units = np.array([r[1] for r in good], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r[2] for r in good])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    roots = root_of([(good[a][0], good[b][0]) for a, b in zip(*np.nonzero(near))], [r[0] for r in rows])
    counts = {r[0]: 0 for r in rows} | {r[0]: int(n) for r, n in zip(good, near.sum(1))}
    found = similar_vectors.link_vectors(frame).collect()
    assert sum(counts.values()) > 100
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (counts[i], roots[i], roots[i] == i) for i in counts
    }


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(11)
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)]
    links += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    frame = spark.createDataFrame([*links, (None, 3), (7, 7)], "x long, y long")
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = {r.node: r.component for r in components.connected_components(frame).collect()}
    assert found == root_of([x for x in links if x[0] != x[1]], nodes)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], f"{DOCS}, lang string, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    urls = spark.createDataFrame([], "id long, url string")
    rules = spark.createDataFrame(url_filter.CRAWL_RULES, "host string, path string, verdict string")
    path = byte_pair.default_vocabulary()
    results = [
        similar_vectors.link_vectors(vectors),
        near_copies.near_copies(docs),
        toxicity.score(docs, toxicity.fit(docs)),
        language.identify(docs, language.fit(docs)),
        matching.score(docs, matching.fit(docs)),
        byte_pair.decode(byte_pair.encode(docs, path), path),
        repeats.remove_repeats(docs),
        token_counts.count_tokens(docs, path),
        url_filter.judge_urls(urls, rules),
        decontaminate.remove_leaks(docs, benchmark),
    ]
    assert all(r.count() == 0 for r in results)
