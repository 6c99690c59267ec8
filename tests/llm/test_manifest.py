"""The document manifest against a tree built in one place. All documents are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from barwise.llm import manifest

SCHEMA = "extra string, text string, n_chars long, lang string, source string, doc_id long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    _, text, n_chars, lang, source, doc_id = row
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def climb(nodes, at=None):
    """Root of some nodes, and the siblings on the way from one of them."""
    siblings = []
    while len(nodes) > 1:
        if at is not None:
            siblings += [nodes[at ^ 1]] if at ^ 1 < len(nodes) else []
            at >>= 1
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def expected_proofs(rows):
    """Subroot, root and siblings by document."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[5] is not None, r[5], leaf_of(r))):
        groups[row[3]].append(row)
    languages = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf_of(r) for r in groups[lang]] for lang in languages}
    subroots = [climb(leaves[lang])[0] for lang in languages]
    found = {}
    for i, lang in enumerate(languages):
        for j, row in enumerate(groups[lang]):
            root, upper = climb(subroots, i)
            found[row[5], leaf_of(row)] = subroots[i], root, climb(leaves[lang], j)[1] + upper
    return found


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_a_tree_built_in_one_place(spark, levels):
    rng = random.Random(levels)
    langs = [None, "", "de", "en", "en", "en", "é", "z", "ﬀ", "🙂"]
    rows = [
        ("x", rng.choice([None, "", "text é 🙂", "a" * 5000]), rng.choice([None, 3]), rng.choice(langs), None, i * 7)
        for i in range(37)
    ]
    rng.shuffle(rows)
    changed = [(*r[:2], r[2] + 1 if r[2] is not None and r[5] % 2 else r[2], *r[3:]) for r in rows if r[5] != 7]
    recorded = manifest.build(spark.createDataFrame(rows, SCHEMA), levels)
    found = manifest.verify(spark.createDataFrame(changed, SCHEMA), recorded).collect()
    expected, after = expected_proofs(rows), {r[5]: leaf_of(r) for r in changed}
    assert len(found) == len(rows)
    for row in found:
        subroot, root, siblings = expected[row.doc_id, row.leaf]
        assert (row.subroot, row.root) == (subroot, root)
        assert [s.left or s.right for s in row.proof if s.left or s.right] == siblings
        current = after.get(row.doc_id)
        assert row.verified == (current == row.leaf)
        if current is None:
            assert row.folded_root is None
            continue
        for step in row.proof:
            current = digest(step.left or "", current, step.right or "")
        assert row.folded_root == current


def test_repeated_rows_single_rows_and_empty_tables(spark):
    row = (None, "a", 1, None, None, None)
    for rows in ([row], [row] * 5 + [(None, "b", 1, "en", None, 3)] * 2):
        docs = spark.createDataFrame(rows, SCHEMA)
        found = manifest.verify(docs, manifest.build(docs)).collect()
        assert len(found) == len(rows) and all(r.verified for r in found)
    assert found[0].root == expected_proofs(rows)[None, leaf_of(row)][1]
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.build(empty).root is None
    assert not manifest.verify(empty, manifest.build(empty)).collect()
