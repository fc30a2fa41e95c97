"""Encoding texts with a merge-type piece vocabulary, and decoding them.

A text is cut before each run of word marks (the character that stands for a
space). No piece of such a vocabulary has a mark behind another character, so
chunks encode independently, and each distinct chunk of a batch is encoded once.

Within a chunk the agenda holds every adjacent pair of symbols that forms a
piece; the pair with the best score merges (the leftmost of equals), which
renews the pairs on both sides, until no pair forms a piece. All chunks of a
batch advance together, one merge each per step. Characters without a piece
become byte pieces. The outcome of every text is checked against the
sentencepiece library in the same Arrow batch.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelstats.sources import tables

MARK = "▁"
_CHUNK = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
# Longer chunks are merged one at a time with a heap.
_LONG = 64
# Chunks that merge together: few enough for the processor's cache.
_CHUNKS_AT_ONCE = 20_000
# Characters that are encoded together; bounds the memory of a task.
_TEXTS_AT_ONCE = 16_000_000


class Merger:
    """The merges of a vocabulary: which two adjacent symbols form which piece.

    Symbols are piece ids; a single character without a piece has an id above
    them, given when it is first met.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = [
            self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)
        ]
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        self.symbol = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.known = size
        self.of_code = np.zeros(0x110000, np.int64)  # the symbol of each character met
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.output = [[i] for i in range(size)]
        for piece in [p for p in self.symbol if len(p) > 1]:
            for character in piece:
                self.of_character(character)
        pairs = {}
        for piece, merged in [x for x in self.symbol.items() if x[1] < size and len(x[0]) > 1]:
            for cut in range(1, len(piece)):
                left, right = self.symbol.get(piece[:cut]), self.symbol.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = merged
        self.merged = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.targets = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        # Scores as ranks, 0 for the best; equal scores share a rank.
        scores = np.array([self.library.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)

    def of_character(self, character: str) -> int:
        found = self.symbol.get(character)
        if found is None:
            found = self.symbol[character] = len(self.output)
            self.output.append([self.bytes[b] for b in character.encode("utf-8")])
        return found

    def encode(self, chunks: list[str]) -> list[list[int]]:
        """The ids of each chunk."""
        found: list[list[int]] = [[]] * len(chunks)
        short = [i for i, chunk in enumerate(chunks) if len(chunk) <= _LONG]
        for start in range(0, len(short), _CHUNKS_AT_ONCE):
            some = short[start : start + _CHUNKS_AT_ONCE]
            for i, symbols in zip(some, self._together([chunks[i] for i in some]), strict=True):
                found[i] = symbols
        for i, chunk in enumerate(chunks):
            if len(chunk) > _LONG:
                found[i] = self._alone(chunk)
        plain, output = self.known, self.output
        return [ids if max(ids) < plain else [x for s in ids for x in output[s]] for ids in found]

    def _together(self, chunks: list[str]) -> list[list[int]]:
        if not chunks:
            return []
        text = "".join(chunks)
        for character in set(text):
            self.of_code[ord(character)] = self.of_character(character)
        symbols = self.of_code[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        owner = np.repeat(np.arange(len(chunks)), lengths)
        done = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        filled, none = 0, np.iinfo(np.int64).max
        rank, merged = self._pairs(symbols, owner, none)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(rank, first)
            spans = np.diff(np.r_[first, len(symbols)])
            going = np.repeat(best < none, spans)
            # Chunks without a pair left are finished and leave the agenda.
            stop = ~going
            leaving = int(stop.sum())
            if leaving:
                done[0][filled : filled + leaving] = owner[stop]
                done[1][filled : filled + leaving] = symbols[stop]
                filled += leaving
            at = np.flatnonzero(going & (rank == np.repeat(best, spans)))
            at = at[np.r_[True, owner[at][1:] != owner[at][:-1]]] if len(at) else at
            symbols[at] = merged[at]
            keep = going
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, owner, rank, merged = symbols[keep], owner[keep], rank[keep], merged[keep]
            # Only the pairs on both sides of a merge are new.
            near = np.r_[place[at], place[at] - 1]
            near = near[near >= 0]
            after = np.minimum(near + 1, len(symbols) - 1)
            joined = (owner[near] == owner[after]) & (near != after)
            rank[near], merged[near] = self._look_up(symbols[near], symbols[after], joined, none)
        order = np.argsort(done[0][:filled], kind="stable")
        ids, ends = done[1][order].tolist(), np.cumsum(np.bincount(done[0][:filled], minlength=len(chunks))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
        after = np.r_[symbols[1:], 0]
        return self._look_up(symbols, after, np.r_[owner[1:] == owner[:-1], False], none)

    def _look_up(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray, none: int):
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = joined & (self.keys[at] == key)
        piece = self.targets[at]
        return np.where(hit, self.rank[piece], none), piece

    def _alone(self, chunk: str) -> list[int]:
        symbols: list[int] = [self.of_character(c) for c in chunk]
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]

        def pair(left: int):
            right = after[left]
            piece = self.merged.get(symbols[left] << 32 | symbols[right]) if right >= 0 else None
            return None if piece is None else (int(self.rank[piece]), left, symbols[left], symbols[right], piece)

        agenda = [x for x in map(pair, range(len(symbols))) if x]
        heapify(agenda)
        while agenda:
            _, left, one, two, piece = heappop(agenda)
            right = after[left]
            if right < 0 or symbols[left] != one or symbols[right] != two:
                continue  # one of the two has merged meanwhile
            symbols[left], symbols[right] = piece, -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            for start in (before[left], left):
                if start >= 0 and (found := pair(start)):
                    heappush(agenda, found)
        return [s for s in symbols if s >= 0]


@lru_cache(maxsize=1)
def merger(model: bytes) -> Merger:
    return Merger(model)


def _chunks(text: str) -> list[str]:
    marked = MARK + text.replace(" ", MARK)
    if text and MARK * 2 not in marked and marked[-1] != MARK:
        # Every mark begins a chunk, which holds for most texts.
        return [MARK + word for word in marked[1:].split(MARK)]
    return _CHUNK.findall(marked) if text else []


def encode_texts(merges: Merger, texts: list[str]) -> list[list[int]]:
    """The ids of each text, without an end id."""
    codes: dict[str, int] = defaultdict(count().__next__)  # numbers chunks as they come
    chunked = [list(map(codes.__getitem__, _chunks(text))) for text in texts]
    ids = merges.encode(list(codes))
    return [list(chain.from_iterable(map(ids.__getitem__, chunks))) for chunks in chunked]


def _slices(texts: list[str]) -> Iterator[slice]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _TEXTS_AT_ONCE:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_documents(docs: DataFrame, model_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256, agrees (and ids, decoded).

    Every whole text is encoded, an end id added, and the ids decoded again.
    The digests are of the decimal ids joined by spaces and of the decoded text
    in UTF-8. ``agrees`` tells whether the sentencepiece library gives the same
    ids. A null or empty text has the end id alone. ``model_file`` defaults to
    the piece vocabulary in the folder TOKENIZER_DIR.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = {
        "doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(),
        "agrees": pa.bool_(),
    }
    schema = pa.schema(fields | ({"ids": pa.list_(pa.int32()), "decoded": pa.string()} if with_ids else {}))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = merger(model.value)
        library, names = merges.library, [str(i) for i in range(merges.known)]
        end = library.eos_id()
        # Ids are kept in millions of small lists without cycles, which the collector
        # would walk through again and again.
        gc.disable()
        for batch in batches:
            every = [text or "" for text in batch.column("text").to_pylist()]
            for part in _slices(every):
                texts = every[part]
                ids = encode_texts(merges, texts)
                agrees = [a == b for a, b in zip(library.encode(texts, num_threads=1), ids, strict=True)]
                for found in ids:
                    found.append(end)
                decoded = library.decode(ids, num_threads=1)
                columns = [
                    batch.column("doc_id")[part.start : part.stop],
                    [len(found) for found in ids],
                    [hashlib.sha256(" ".join(map(names.__getitem__, found)).encode()).hexdigest() for found in ids],
                    [hashlib.sha256(text.encode()).hexdigest() for text in decoded],
                    agrees,
                    *([ids, decoded] if with_ids else []),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema
                )
        gc.enable()

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return chosen.mapInArrow(encoded, from_arrow_schema(schema))


def document_pieces(spark: SparkSession, store: str) -> DataFrame:
    """Digests of a store's documents, encoded and decoded."""
    return encode_documents(tables.read_table(spark, store, "documents"), with_ids=False)
