"""The manifest and its proofs against a direct version on rows made up for these tests."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from switchboard.llm import queries


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def build(level: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top of a tree and, for each leaf, the siblings before and after it, level by level."""
    proofs, places = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        runs = [level[i : i + 8] for i in range(0, len(level), 8)]
        for proof, place in zip(proofs, places):
            proof.append((runs[place // 8][: place % 8], runs[place // 8][place % 8 + 1 :]))
        level, places = [digest(*run) for run in runs], [place // 8 for place in places]
    return level[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    order = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in order:
        leaves = sorted((r[0] is not None, r[0] or 0, row_digest(*r[:5]), row_digest(*r[:4], r[5])) for r in rows if r[2] == lang)
        trees.append((leaves, *build([leaf[2] for leaf in leaves])))
    root, upper = build([subroot for _, subroot, _ in trees])
    out = []
    for (leaves, subroot, proofs), above in zip(trees, upper):
        for (known, doc_id, leaf, received), proof in zip(leaves, proofs):
            folded = received
            for before, after in proof + above:
                folded = digest(*before, folded, *after)
            parts = [d for before, after in proof + above for d in before + after]
            out.append((doc_id if known else None, leaf, subroot, root, digest(*parts), folded, folded == root))
    return sorted(out, key=str)


def check(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string, received_text string, rank int, leaf string"
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], schema)
    got = sorted((tuple(r) for r in queries.verified_documents(docs).collect()), key=str)
    assert got == expected(rows)
    return got


def test_equals_direct_version(spark):
    """Trees of one leaf, of exact and of uneven levels, more trees than a run holds, and changed texts."""
    sizes = {None: 1, "é": 8, "z": 9, "a": 70, "b": 513, "": 2} | {f"l{i}": 1 + i for i in range(12)}
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            i = (len(rows) * 7919) % 100_003
            rows.append((i, None if i % 5 == 0 else "s", lang, i % 9, f"Texte é {i}", f"Texte é {i}" if i % 3 else "changed"))
    got = check(spark, rows)
    assert {r[-1] for r in got} == {True, False}


def test_odd_rows(spark):
    same = (4, "s", "en", 1, "copy", "copy")
    check(spark, [same, same, (None, None, None, None, None, None), (None, "s", "en", 1, "", ""), (5, "s", "en", 1, None, "")])
    check(spark, [same])
    docs = spark.createDataFrame([(*same,)], "doc_id long, source string, lang string, n_chars long, text string, received_text string")
    assert queries.verified_documents(docs.where(F.lit(False))).collect() == []
