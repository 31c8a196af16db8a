"""Token ids of whole corpora in compact binary files (patched frame of reference) that training can read at any offset.

A file holds blocks of ``BLOCK`` ids, then the index, then the index's length as
an unsigned 64-bit number. All numbers are little-endian.

* A block starts with its smallest id (32 bits), the bit width of a packed value
  (8 bits) and the number of exceptions (16 bits). Packed values follow: each id
  less the smallest one, cut to that width. Exceptions are values too wide for it,
  as their places in the block (16 bits each) and the bits that were cut off (32).
* The index is an ``npz`` archive: ``starts`` of the blocks in bytes, and for each
  document its ``doc_ids`` entry, whether it has none (``nameless``) and the number
  of ids in the file up to its end (``ends``).
"""

from __future__ import annotations

import io
import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
#: Share of a block's values that its packed width must hold.
PACKED_SHARE = 0.95
#: Ids that a reader decodes at a time; a longer document is read whole.
READ_IDS = 1 << 20
HEADER = struct.Struct("<IBH")
INDEX_COLUMNS = "part long, file string, n_ids long"

#: Unicode white space.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: ASCII punctuation but the apostrophe, which can start a token that goes on with letters.
MARKS = r"!-&(-/:-@\[-`{-~"
#: The tokenizer always splits a text where white space follows something else, where a mark
#: follows a letter, and after a single line end before something else.
PIECES = re.compile(f"\n(?![{BLANK}])|[{BLANK}]*(?:[^{BLANK}{MARKS}]++(?<=[{LETTERS}])|[^{BLANK}]+)|[{BLANK}]+")
#: Pieces that the tokenizer doesn't split before it merges bytes.
WORD = re.compile(f" ?[{LETTERS}]+")
#: The characters that stand for the bytes of such words in the tokenizer's vocabulary.
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
KNOWN_PIECES = 1_000_000


class PieceEncoder:
    """Encodes texts by a tokenizer file, each different piece once while it is remembered."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers."""
        if len(self.known) > KNOWN_PIECES // 2:
            # Pieces that are still in use come back from here, so that frequent ones are never forgotten.
            self.known, self.older = {}, self.known
        cut = [PIECES.findall(text) for text in texts]
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(cut)))
        back = new & self.older.keys()
        self.known.update((piece, self.older[piece]) for piece in back)
        new -= back
        words = list(filter(WORD.fullmatch, new))
        for word in words:
            merged = self.merge(word.encode().decode("latin-1").translate(BYTE_NAMES))
            self.known[word] = array("I", [token.id for token in merged]).tobytes()
        others = list(new.difference(words))
        for piece, coded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece] = array("I", coded.ids).tobytes()
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


@cache
def piece_encoder(tokenizer_path: str) -> PieceEncoder:
    """The process's encoder for a tokenizer file, which remembers pieces from one task to the next."""
    return PieceEncoder(tokenizer_path)


def pack_block(ids: np.ndarray) -> bytes:
    lowest = int(ids.min())
    values = ids - np.uint32(lowest)
    at = int(np.ceil(PACKED_SHARE * len(values))) - 1
    width = int(np.partition(values, at)[at]).bit_length()
    places = np.flatnonzero(values >> np.uint32(width)) if width < 32 else np.empty(0, int)
    bits = np.unpackbits(values.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
    exceptions = places.astype("<u2").tobytes() + (values[places] >> np.uint32(width)).astype("<u4").tobytes()
    return HEADER.pack(lowest, width, len(places)) + np.packbits(bits).tobytes() + exceptions


def unpack_block(block: bytes, size: int) -> np.ndarray:
    lowest, width, exceptions = HEADER.unpack_from(block)
    end = HEADER.size + -(-size * width // 8)
    bits = np.zeros((size, 32), np.uint8)
    packed = np.frombuffer(block, np.uint8, end - HEADER.size, HEADER.size)
    bits[:, 32 - width :] = np.unpackbits(packed, count=size * width).reshape(size, width)
    values = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
    places = np.frombuffer(block, "<u2", exceptions, end)
    values[places] |= np.frombuffer(block, "<u4", exceptions, end + 2 * exceptions) << np.uint32(width)
    return values + np.uint32(lowest)


class TokenFileWriter:
    def __init__(self, out: pa.NativeFile):
        self.out, self.waiting, self.n_ids = out, b"", 0
        self.starts, self.doc_ids, self.nameless, self.ends = [], [], [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.n_ids += len(ids) // 4
        self.doc_ids.append(doc_id or 0)
        self.nameless.append(doc_id is None)
        self.ends.append(self.n_ids)

    def write(self, ids: bytes, last: bool = False) -> None:
        """Write the ids of documents that were added, in the same order; an incomplete block waits for more."""
        values = np.frombuffer(self.waiting + ids, "<u4")
        whole = len(values) if last else len(values) // BLOCK * BLOCK
        for start in range(0, whole, BLOCK):
            self.starts.append(self.out.tell())
            self.out.write(pack_block(values[start : min(start + BLOCK, whole)]))
        self.waiting = values[whole:].tobytes()

    def finish(self) -> None:
        self.write(b"", last=True)
        index = io.BytesIO()
        np.savez(
            index,
            starts=np.array([*self.starts, self.out.tell()], "<u8"),
            doc_ids=np.array(self.doc_ids, "<i8"),
            nameless=np.array(self.nameless, bool),
            ends=np.array(self.ends, "<u8"),
        )
        self.out.write(index.getvalue())
        self.out.write(struct.pack("<Q", index.tell()))


class TokenFile:
    """Random access to one file: only the blocks that hold the wanted ids are read."""

    def __init__(self, path: str):
        system, name = pa.fs.FileSystem.from_uri(path)
        self.source = system.open_input_file(name)
        size = self.source.size()
        (length,) = struct.unpack("<Q", self.source.read_at(8, size - 8))
        with np.load(io.BytesIO(self.source.read_at(length, size - 8 - length))) as index:
            self.starts, self.ends = index["starts"].astype(np.int64), index["ends"].astype(np.int64)
            self.doc_ids = [None if none else int(i) for i, none in zip(index["doc_ids"], index["nameless"])]

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self.source.close()

    def read(self, start: int, stop: int) -> np.ndarray:
        """The file's ids from ``start`` up to ``stop``."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, -(-stop // BLOCK)
        data = self.source.read_at(int(self.starts[last] - self.starts[first]), int(self.starts[first]))
        places = self.starts[first : last + 1] - self.starts[first]
        total = int(self.ends[-1])
        blocks = [
            unpack_block(data[places[i] : places[i + 1]], min(BLOCK, total - (first + i) * BLOCK)) for i in range(last - first)
        ]
        return np.concatenate(blocks)[start - first * BLOCK : stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, start in the file and token ids."""
        begins = np.r_[0, self.ends[:-1]] if len(self.ends) else self.ends
        doc = 0
        while doc < len(self.ends):
            after = max(doc + 1, int(np.searchsorted(self.ends, begins[doc] + READ_IDS, "right")))
            base = int(begins[doc])
            ids = self.read(base, int(self.ends[after - 1]))
            for i in range(doc, after):
                yield self.doc_ids[i], int(begins[i]), ids[begins[i] - base : self.ends[i] - base]
            doc = after


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Encode every whole text and write the ids, each document closed by ``end_id``, in ascending ``doc_id`` order.

    ``folder`` is a path or URI that all executors reach. Returns the list of files,
    to be stored with them: ``part`` (their order), ``file`` and ``n_ids``. Only listed
    files count, since a task that was lost may leave one behind; running the list
    again writes new files.

    A null text is empty. Documents without an id come first. Rows that repeat an id
    are documents of their own, next to each other. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, end = piece_encoder(tokenizer_path), None, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            if writer is None and len(batch):
                part = int(batch["part"].iloc[0])
                path = os.path.join(folder, f"{part:06d}-{uuid.uuid4().hex}.ids")
                system, name = pa.fs.FileSystem.from_uri(path)
                system.create_dir(os.path.dirname(name), recursive=True)
                writer = TokenFileWriter(system.open_output_stream(name))
            for start in range(0, len(batch), 200):
                some = batch.iloc[start : start + 200]
                coded = [ids + end for ids in encoder.encode(some["text"].to_list())]
                for doc_id, ids in zip(some["doc_id"], coded):
                    writer.add(None if pd.isna(doc_id) else int(doc_id), ids)
                writer.write(b"".join(coded))
        if writer is not None:
            writer.finish()
            writer.out.close()
            yield pd.DataFrame({"part": [part], "file": [path], "n_ids": [writer.n_ids]})

    # The row number spreads documents that share an id, or have none, over several files.
    numbered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    placed = numbered.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    # Ids travel as text, so that a missing one doesn't turn the others into floating-point numbers.
    named = placed.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("string").alias("doc_id"), "text")
    return named.mapInPandas(run, INDEX_COLUMNS)


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the listed files.

    ``start`` counts the ids of all documents before it, and ``ids`` are little-endian
    unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "start", "n_tokens", "ids"]
        for batch in batches:
            for path, base in zip(batch["file"], batch["base"]):
                rows, size = [], 0
                with TokenFile(path) as file:
                    for doc_id, start, ids in file.documents():
                        rows.append((doc_id, base + start, len(ids), ids.astype("<u4").tobytes()))
                        size += len(ids)
                        if size > READ_IDS:
                            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    # One row per file, so this window is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = files.select("part", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    spread = based.repartition(max(1, files.count()), "part")
    return spread.mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")
