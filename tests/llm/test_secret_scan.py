"""Credentials in texts. All credentials here are random and made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from barwise.llm import secret_scan

ODD_TEXTS = [
    None, "", " \n", "password=", "password=short", "PASSWD : \"Long-enough_1==\" x", "api-key=abcdefgh1",
    "apikey='abcdefgh1'", "secret=\"token: abcdefghij", "token=secret=abcdefgh", "AKIA", "AKIAABCDEFGHIJK", "xAKIAABCDEFGHIJKLé",
    "ſecret=abcdefghij", "f" * 31, "é" + "0" * 32 + "g", "a" * 40_000, "password\n=abcdefghij", "🙂 token=" + "9" * 40,
]


def hexadecimal(rng, size):
    return "".join(rng.choices("0123456789abcdef", k=size))


def sentence(rng):
    words = ["morning", "expedition", "a", "GOVERNMENT", "of", "mail7.example.com", "12.30.155.2"]
    words += [str(rng.randrange(10**15, 10**16)), f"{rng.randint(10, 255)}.{rng.randint(10, 255)}.{rng.randint(10, 255)}.7"]
    made = ("".join(rng.choices("aeioulnrst", k=rng.randint(2, 12))) for _ in range(30))
    return " ".join(rng.sample([*words, *made], 20))


def expected(text):
    """Marked credentials by the plain patterns, each tried on the whole text."""
    found = []
    patterns = [
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
        r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        r"(AKIA[A-Z0-9]+)",
        r"([0-9a-f]+)",
    ]
    for kind, (pattern, least) in enumerate(zip(patterns, (8, 16, 32))):
        for m in re.finditer(pattern, text or ""):
            if len(m.groups()[-1]) >= least:
                found.append((m.start(), kind, m.end()))
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    marked = [
        f"{sentence(rng)} {rng.choice(['password=', 'token = \"', 'API_KEY: '])}{hexadecimal(rng, rng.choice([18, 40]))} "
        f"{sentence(rng)} AKIA{''.join(rng.choices('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', k=16))}"
        for _ in range(300)
    ]
    return [*ODD_TEXTS, *marked, *marked[:3]]


def test_marked_credentials_equal_the_plain_patterns(spark, rows):
    docs = spark.createDataFrame(list(enumerate(rows)), "id long, text string").selectExpr("*", "1 as secrets")
    found = secret_scan.scan(docs, secret_scan.fit(docs)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.secrets if s.marked] == expected(rows[row.id]), rows[row.id]


def test_unmarked_credentials_are_known_by_their_format(spark, rows):
    rng = random.Random(4)
    model = secret_scan.fit(spark.createDataFrame([(text,) for text in rows], "text string"))
    secrets = [hexadecimal(rng, 18) for _ in range(200)]
    texts = [f"é {sentence(rng)}\n({secret}). {sentence(rng)}" for secret in secrets]
    found = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), model).collect()
    spans = [(r.id, texts[r.id][s.start : s.end], s.marked) for r in found for s in r.secrets]
    hit = {(i, value) for i, value, marked in spans if not marked}
    assert len(hit) == len(spans) and hit <= set(enumerate(secrets))
    assert len(hit) >= 0.95 * len(secrets)


def test_nothing_is_known_by_format_without_examples(spark):
    docs = spark.createDataFrame([("plain words of prose and 0123456789abcdef",), (None,)], "text string")
    assert not any(r.secrets for r in secret_scan.scan(docs, secret_scan.fit(docs)).collect())
    empty = docs.limit(0)
    assert not secret_scan.scan(empty, secret_scan.fit(empty)).collect()


def test_states_merge_when_their_continuations_agree():
    rng = random.Random(2)
    values = ["x" + "".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(2000)]
    states = secret_scan._infer(values)
    assert len(states) < 12  # the prefix tree has some 1,000
    assert set(states[0][0]) == {"x"} and "x" not in states[states[0][0]["x"]][0]
