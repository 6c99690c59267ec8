"""Repeating stretches against a search over all periods. All texts are made up."""

from __future__ import annotations

import random

from barwise.llm import periodic, texts

ODD_TEXTS = [None, "", "  ", "a", "a a a a a", "a a a a a a", "A a " * 9, "x" * 5000, "漢字 🙂\n" * 5, "one\x1cword " * 7]


def expected_runs(words):
    """Every maximal stretch of every period, each stretch with its smallest period."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(6, 4 * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_text(rng):
    """Random words with phrases repeated inside repeated phrases."""
    words = rng.choices("abc", k=rng.randint(0, 30))
    for _ in range(rng.randint(0, 4)):
        start = rng.randint(0, len(words))
        phrase = words[start : start + rng.randint(1, 9)]
        words[start:start] = (phrase * 7)[: rng.randint(0, 7 * len(phrase))]
    return rng.choice([" ", "\n", "\t  "]).join(words)


def test_runs_equal_a_search_over_all_periods(spark):
    rng = random.Random(5)
    rows = ODD_TEXTS + [made_text(rng) for _ in range(3000)] + ["a b c " * 3, "a b c " * 4]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(rows)], "id long, text string, other string")
    for row in periodic.find_runs(docs.selectExpr("*", "0 as runs")).collect():
        words = [w for w in texts.SPACES.split(rows[row.id] or "") if w]
        runs = expected_runs(words)
        assert [tuple(r) for r in row.runs] == runs, rows[row.id]
        assert row.collapsed == collapsed(words, runs) and row.other == "kept"


def test_long_texts_and_repeated_rows(spark):
    long = " ".join(f"w{i}" for i in range(200_000)) + " again and" * 300_000
    rows = [(1, long), (1, long), (2, "so " * 10)]
    found = periodic.find_runs(spark.createDataFrame(rows, "id long, text string")).collect()
    assert sorted((r.id, *r.runs[0]) for r in found) == [(1, 200_000, 600_000, 2)] * 2 + [(2, 0, 10, 1)]
    assert not periodic.find_runs(spark.createDataFrame([], "id long, text string")).collect()
