"""Token files: exact round trips, random access, and the tokenizer's own ids."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from switchboard.llm import queries, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENCODER = token_files.PieceEncoder(TOKENIZER)  # loading it takes longer than an example may
BLANKS = "a \t\n\r\x1c\x85\xa0\u1680\u2003\u2028\u200b\u3000é!1²\'<|endoftext|>"


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), min_size=1, max_size=600))
def test_blocks_keep_every_id(ids):
    values = np.array(ids, np.uint32)
    assert token_files.unpack_block(token_files.pack_block(values), len(values)).tolist() == ids


def test_few_large_ids_do_not_widen_a_block():
    ids = np.r_[np.arange(100, 4100), [2**31] * 20].astype(np.uint32)
    assert len(token_files.pack_block(ids)) < 4020 * 12 // 8 + 200


@given(st.lists(st.text(BLANKS, max_size=30) | st.text(max_size=12), max_size=5))
def test_pieces_give_the_ids_of_the_whole_text(texts):
    encoder = ENCODER
    encoder.known.clear()
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert got == [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_are_encoded_once():
    """However a word is punctuated, and in whichever task of a process it comes."""
    encoder = token_files.PieceEncoder(TOKENIZER)
    encoder.encode(["a house, a house. a house!\nhouse", "my house? (house)"])
    assert set(encoder.known) == {"a", " house", ",", " a", ".", "!", "\n", "house", "my", "?", " (house)"}
    assert token_files.piece_encoder(TOKENIZER) is token_files.piece_encoder(TOKENIZER)


def test_pieces_in_use_outlast_a_full_memory(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_PIECES", 6)
    encoder = token_files.PieceEncoder(TOKENIZER)
    for text in [f"one of the words {i}, the élan" for i in range(9)]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder.tokenizer.encode(text).ids
        assert " the" in encoder.known and len(encoder.known) + len(encoder.older) < 20


def test_whole_table(spark, tmp_path):
    """Null, empty and long texts, repeated and missing ids; every file can be read from any offset."""
    texts = {i: f"text {i} é\n" * (i % 7) for i in range(0, 900, 3)} | {7: None, 8: "", 10: "x" * 50_000 + " word" * 20_000}
    rows = [(i, text, 1) for i, text in texts.items()] + [(8, "again", 1), (None, "no id", 1), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    coded = sorted(((i is not None, i or 0), [*tokenizer.encode(t or "").ids, 2]) for i, t, _ in rows)
    got = queries.token_files_content(spark, str(tmp_path)).orderBy("start").collect()
    start, want = 0, []
    for (known, doc_id), ids in coded:
        want.append((doc_id if known else None, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["n_tokens"], r["ids_crc32"])) for r in got)
    for r in got:
        assert r["start"] == start
        start += r["n_tokens"]
    assert [r["doc_id"] for r in got] == [i if known else None for (known, i), _ in coded]

    files = token_files.write_token_files(docs, TOKENIZER, 2, str(tmp_path / "ids")).collect()
    with token_files.TokenFile(max(files, key=lambda r: r["n_ids"])["file"]) as file:
        every = file.read(0, int(file.ends[-1]))
        for start, stop in [(0, 1), (4095, 4097), (5000, 13_000), (len(every) - 1, len(every)), (3, 3)]:
            assert (file.read(start, stop) == every[start:stop]).all()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.token_files_content(spark, str(tmp_path)).collect() == []
