"""The manifest against a plain version that holds the whole tree in memory."""

import random
from hashlib import sha256

import pytest

from finpulse.llm import manifest


def sha(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[2], row[3], row[4], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def whole_tree(nodes):
    """Root of a list of nodes, and for each node its siblings on the way up."""
    siblings, over = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, below = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for j, members in enumerate(over[at : at + 3]):
                for i in members:
                    siblings[i].append((run[:j], run[j + 1 :]))
            above.append(sha("".join(run)))
            below.append([i for members in over[at : at + 3] for i in members])
        nodes, over = above, below
    return nodes[0], siblings


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[2], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        own = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
        trees[source] = own, *whole_tree([leaf(r, r[1]) for r in own])
    root, above = whole_tree([trees[s][1] for s in order])
    out = []
    for source, more in zip(order, above):
        own, subroot, siblings = trees[source]
        for row, steps in zip(own, siblings):
            node = leaf(row, row[5])
            for left, right in steps + more:
                node = sha("".join([*left, node, *right]))
            proof = "".join("".join(left + right) for left, right in steps + more)
            out.append((row[0], leaf(row, row[1]), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def found(spark, rows, levels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, received_text string, tree string, place string")
    got = manifest.audited(docs, superblock_levels=levels).collect()
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof.replace(".", "").replace(" ", ""), r.folded_root, r.verified) for r in got), key=str)


def documents(n, sources, seed):
    # Made-up rows; every third copy was changed on its way.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = rng.choice([None, "", "a\nb", "é\n" * 3, "x" * 50_000 + "\n"])
        rows.append((i, text, rng.choice(sources), rng.choice([None, "", "en"]), rng.choice([None, 5]), text and text.replace("\n", "") if i % 3 == 0 else text, "t", None))
    return rows


@pytest.mark.parametrize("levels", [2, 8])
def test_manifest_equals_a_whole_tree(spark, levels):
    rows = documents(80, [None, "", "a", "a", "a", "a", "ö", "z"], 1)
    rows += [rows[0], rows[0], (None, "no id", "a", None, None, "no id", "t", None), (3, "same id", "a", None, None, "same id", "t", None)]
    got = found(spark, rows, levels)
    assert got == expected(rows)
    assert 0 < sum(r[-1] for r in got) < len(got)


@pytest.mark.parametrize("rows", [[], documents(5, ["a", "b", "c", "d"], 4)])
def test_small_tables(spark, rows):
    assert found(spark, rows, 1) == (expected(rows) if rows else [])
