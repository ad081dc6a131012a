"""The manifest against trees hashed level by level in plain Python."""

import hashlib

import pytest

from tidewater.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def prove(nodes):
    """Root and each node's siblings, by building the tree whole."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = i - i % 3
            proofs[k] += nodes[run:i] + nodes[i + 1:run + 3]
            at[k] = i // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    code = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row, text: digest(*map(code, (row[0], row[2], row[3], row[4], text)))
    sources = sorted({row[2] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: sorted((row for row in rows if row[2] == name), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row, row[1]))) for name in sources}
    proven = {name: prove([leaf(row, row[1]) for row in trees[name]]) for name in sources}
    root, above = prove([proven[name][0] for name in sources])
    return sorted((row[0] or -1, leaf(row, row[1]), proven[name][0], root, digest(*proof, *upper), row[1] == row[5])
                  for name, upper in zip(sources, above) for row, proof in zip(trees[name], proven[name][1]))


@pytest.mark.parametrize("height", [1, 2, 6])
def test_manifest_equals_a_tree_built_whole(spark, height):
    rows = [(i, f"text\n{i}", "big", "en", 6, f"text{i}" if i % 7 == 0 else f"text\n{i}") for i in range(112)]
    rows += [(200 + i, "é", f"s{i % 5}", None, None, "é") for i in range(13)]
    rows += [(300, None, None, "en", 0, None), (301, "", "", "en", 0, ""), (None, "x", "big", "en", 1, "x"), (5, "text\n5", "big", "en", 6, "text\n5"), (302, "a" * 200_000, "long", "en", 1, "a")]
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], "doc_id long, text string, source string, lang string, n_chars long, received_text string, tree string, `a.b` string")
    got = manifest.verify_documents(docs, height=height).collect()  # low trees need many rounds of swaps
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == expected(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_manifest_of_one_leaf_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a", "s", "en", 1, "b")], "doc_id long, text string, source string, lang string, n_chars long, received_text string")
    row = manifest.verify_documents(docs).first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == digest() and not row.verified
    assert manifest.verify_documents(docs.limit(0)).isEmpty()
