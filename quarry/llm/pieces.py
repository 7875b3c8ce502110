"""Encode texts into SentencePiece BPE ids and decode ids, with vectorised merge rounds.

A text is cut into words that start at a space; no piece of the model crosses
such a cut, so words merge independently and each distinct word of a chunk is
encoded once.  All words lie in flat arrays of symbols.  In each round every
word finds its best-ranked pair of neighbours (a segmented minimum), merges
that pair wherever it occurs, leftmost first, and the arrays are compacted.
Words without a pair left are done.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packed import _BYTE_VALUES, Chunk, RunHash, chunks
from quarry.llm.tables import own_id, read, texts

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space in pieces
_MARK_BYTES = MARK.encode()
#: Larger chunks repeat more words, smaller ones take less memory.
CHUNK_BYTES = 1 << 21
_NONE = np.int64((1 << 31) - 1)
_HASH_BITS = 20


def _pair_hash(key: np.ndarray) -> np.ndarray:
    return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _HASH_BITS)).astype(np.int64)


@dataclass
class Pieces:
    """A BPE model with byte fallback as arrays.  Its size is that of the vocabulary."""

    codes: np.ndarray  # code points of single-character symbols, sorted
    code_symbols: np.ndarray
    pairs: np.ndarray  # left symbol * 2**32 + right symbol, sorted
    merged: np.ndarray
    ranks: np.ndarray  # of the merged symbol; the smallest merges first
    careful: np.ndarray  # per symbol: may a merge with it come before other merges of its own rank?
    byte_ids: np.ndarray
    piece_bytes: list[bytes]  # what each id decodes to

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any(a != MARK and b == MARK for i in normal for a, b in zip(names[i], names[i][1:])):
            raise ValueError("a piece of the model goes on after a space")
        symbol = {names[i]: i for i in normal}
        for character in sorted({c for i in normal for c in names[i]} - set(symbol)):
            symbol[character] = len(names) + len(symbol)  # merges, but has no id of its own
        order = {score: rank for rank, score in enumerate(sorted({-model.get_score(i) for i in normal}))}
        rows = []
        careful = np.zeros(max(symbol.values()) + 1, bool)
        rank = {i: order[-model.get_score(i)] for i in normal}
        for i in normal:
            for cut in range(1, len(names[i])):
                left, right = symbol.get(names[i][:cut]), symbol.get(names[i][cut:])
                if left is not None and right is not None:
                    rows.append((left << 32 | right, i, rank[i]))
                    for part in (left, right):
                        careful[part] |= rank[i] <= rank.get(part, -1)
        pairs, merged, ranks = (np.array(x, np.int64) for x in zip(*sorted(rows)))
        codes = sorted((ord(s), i) for s, i in symbol.items() if len(s) == 1)
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        decoded = [b"" if model.is_control(i) else names[i].replace(MARK, " ").encode() for i in range(size)]
        for b, i in enumerate(byte_ids):
            decoded[i] = bytes([b])
        decoded[model.unk_id()] = " ⁇ ".encode()
        return cls(*map(np.array, zip(*codes)), pairs, merged, ranks, careful, np.array(byte_ids), decoded)

    @cached_property
    def _flat(self) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([0, *map(len, self.piece_bytes)])
        return np.frombuffer(b"".join(self.piece_bytes), np.uint8), np.cumsum(sizes)

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Index into ``pairs`` by hash, and the hashes that several pairs share."""
        hashes = _pair_hash(self.pairs)
        slots = np.zeros(1 << _HASH_BITS, np.int32)
        slots[hashes] = np.arange(len(hashes))
        return slots, np.bincount(hashes, minlength=len(slots)) > 1

    def _find(self, key: np.ndarray) -> np.ndarray:
        """The index in ``pairs`` of each key that is there."""
        slots, shared = self._slots
        hashes = _pair_hash(key)
        found = slots[hashes]
        again = np.flatnonzero(shared[hashes])
        found[again] = np.minimum(np.searchsorted(self.pairs, key[again]), len(self.pairs) - 1)
        return found

    def _rank(self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each symbol in ``at`` with its right neighbour."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] << 32 | symbols[after]
        found = self._find(key)
        fits = (self.pairs[found] == key) & (words[at] == words[after]) & (after > at) & (symbols[at] >= 0)
        return np.where(fits, self.ranks[found], _NONE), self.merged[found]

    def encode_words(self, text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, back to back, and the number of each; ``sizes`` are in characters."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        found = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        symbols = np.where(self.codes[found] == codes, self.code_symbols[found], -1)
        words = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(codes))  # first character of each symbol
        rank, merged = self._rank(symbols, words, place)
        done = []
        while len(symbols):
            begin = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
            span = np.diff(np.append(begin, len(words)))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), begin)
            over = np.repeat(best >> 32 == _NONE, span)
            if over.any():
                done.append((place[over], symbols[over], words[over]))
            first = np.repeat(best & 0xFFFFFFFF, span)
            pick = ~over & (rank == np.repeat(best >> 32, span)) & (merged == merged[first])
            pick &= ~self.careful[merged] | (np.arange(len(rank)) == first)
            at = np.flatnonzero(pick)
            if len(at) > 1:  # of overlapping pairs, every other one from the left
                fresh = np.concatenate(([True], at[1:] != at[:-1] + 1))
                index = np.arange(len(at))
                at = at[(index - np.maximum.accumulate(np.where(fresh, index, 0))) % 2 == 0]
            symbols[at] = merged[at]
            keep = ~over
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, words, place, rank, merged, changed = (
                x[keep] for x in (symbols, words, place, rank, merged, changed)
            )
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            if len(again):
                rank[again], merged[again] = self._rank(symbols, words, again)
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(sizes), np.int64)
        place, symbols, words = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        place, symbols, words = place[order], symbols[order], words[order]
        return self._with_bytes(codes[place], symbols, words, len(sizes))

    def _with_bytes(self, codes, symbols, words, n):
        """Replace characters without a piece by the ids of their UTF-8 bytes."""
        bare = (symbols < 0) | (symbols >= len(self.piece_bytes))
        if not bare.any():
            return symbols.astype(np.int32), np.bincount(words, minlength=n)
        plain = codes[bare]
        width = np.ones(len(symbols), np.int64)
        width[bare] = 1 + (plain >= 0x80) + (plain >= 0x800) + (plain >= 0x10000)
        ids = np.repeat(symbols, width)
        data = np.frombuffer(plain.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[np.repeat(bare, width)] = self.byte_ids[data]
        return ids.astype(np.int32), np.bincount(np.repeat(words, width), minlength=n)

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text of a chunk, and their offsets."""
        data, offsets = chunk.data, chunk.offsets
        if _MARK_BYTES in data.tobytes():  # the model can't tell it from a space
            whole = [data[a:b].tobytes().replace(_MARK_BYTES, b" ") for a, b in zip(offsets, offsets[1:])]
            data = np.frombuffer(b"".join(whole), np.uint8)
            offsets = np.cumsum([0, *map(len, whole)])
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 0x20)  # every text begins with a space
        offsets = offsets + np.concatenate(([0], np.cumsum(full)))
        if not len(data):
            return np.zeros(0, np.int32), offsets
        space = data == 0x20
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, pick, which = np.unique(RunHash(_BYTE_VALUES[data])(starts, ends), return_index=True, return_inverse=True)
        size = ends[pick] - starts[pick]
        take = np.repeat(starts[pick] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        words = data[take]
        characters = np.add.reduceat((words & 0xC0) != 0x80, np.cumsum(size) - size, dtype=np.int64)
        ids, counts = self.encode_words(words.tobytes().decode().replace(" ", MARK), characters)
        first = np.cumsum(counts) - counts
        per_word = counts[which]
        total = np.concatenate(([0], np.cumsum(per_word)))
        ids = ids[np.repeat(first[which] - total[:-1], per_word) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that aren't UTF-8 become U+FFFD."""
        data, begin = self._flat
        size = np.diff(begin)[ids]
        ends = np.concatenate(([0], np.cumsum(size)))
        flat = data[np.repeat(begin[ids] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
        cuts = ends[offsets].tolist()
        return [
            flat[a + (flat[a : a + 1] == b" " and b > a) : b].decode(errors="replace") for a, b in zip(cuts, cuts[1:])
        ]


def encode_and_decode(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Columns ``doc_id``, ``ids`` and ``decoded`` (the text that the ids stand for) of every row.

    ``model_path`` names a SentencePiece BPE model with byte fallback and no
    text normalisation; by default one in the folder that the environment
    variable TOKENIZER_DIR names.  Ids are those of the sentencepiece library,
    without begin and end ids.  A NULL or empty text has no ids and decodes to
    ''.  Repeated rows each get a row.  Other columns are ignored.
    """
    pieces = Pieces.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), CHUNK_BYTES):
                ids, offsets = pieces.encode(chunk)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(chunk.first, len(chunk)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                        pa.array(pieces.decode(ids, offsets), pa.string()),
                    ],
                    ["id", "ids", "decoded"],
                )

    encoded = texts(documents).mapInArrow(run, "id long, ids array<int>, decoded string")
    return encoded.select(own_id().alias("doc_id"), "ids", "decoded")


def round_trip_digests(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Number of ids, and digests of the ids and of the decoded text, of every document."""
    return encode_and_decode(documents, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the SentencePiece ids of every document and of the text they decode to."""
    return round_trip_digests(read(spark, root, "documents"))
