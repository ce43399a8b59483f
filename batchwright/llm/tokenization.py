"""Byte-pair encoding and decoding with a compiled tokenization automaton.

The merge list is compiled into a deterministic automaton whose accepted paths are
exactly the correct tokenizations. It starts with one state that allows every
symbol. Each merge ``u v -> uv`` adds a gadget: arcs labelled ``u`` now lead to a
copy of their target without the ``v`` arc, and every state with a ``u`` arc gains
a ``uv`` arc to where ``v`` led. A word is encoded by following arcs whose labels
spell it; there is only one such path. Decoding emits the labels.

All arcs with one label lead to one state, and a copy differs from its original by
one arc, so a state is stored as (original, missing label) and an arc is looked up
through that chain once and then kept in a table.

NULL and empty texts give no tokens. Word splitting follows the tokenizer file of
the lower-casing, white-space-dropping kind with word-end marks.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
import regex
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from batchwright.llm.hashing import small_batches
from batchwright.session import ship_package

# str.split() also splits at these four control characters, which are no blanks here.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_BLANKS = regex.compile(r"[^\S\x1c-\x1f]+")
# At most so many entries of about 250 bytes each are kept for chunks, words and arcs.
_KEPT_CHUNKS = 100_000
_KEPT_WORDS = 250_000
_KEPT_ARCS = 200_000


_SHORT = (2, 1)


class MergeAutomaton:
    """States are numbered by the merge that made them; state 0 allows all symbols."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end_mark: str):
        self.labels = {i: t for t, i in vocab.items()}
        n = max(vocab.values()) + 1
        self.made = [0] * n            # merge that made a token, 0 for symbols
        self.left = [0] * n
        self.target: list[int | None] = [None] * n
        self.copied_from = [0] * (len(merges) + 1)   # state before the label's first copy
        self.label_of = [0] * (len(merges) + 1)
        self.copies: dict[int, list[int]] = {}       # by label, the states made for it
        self.missing: dict[tuple[int, int], int] = {}  # (label, missing label) -> merge
        self.arcs: dict[tuple[int, int], bool] = {}
        joined = {a + b for a, b in merges}
        for token, i in vocab.items():
            if token not in joined:
                self.target[i] = 0
        for k, (a, b) in enumerate(merges, 1):
            u, v, t = vocab[a], vocab[b], vocab[a + b]
            self.made[t], self.left[t] = k, u
            if self.target[u] is None or self.target[v] is None or not self._arc(self.target[u], v):
                continue  # no text ever reaches this merge
            self.target[t] = self.target[v]
            own = self.copies.setdefault(u, [])
            self.copied_from[k] = self.copied_from[own[0]] if own else self.target[u]
            self.label_of[k] = u
            self.missing[u, v] = k
            own.append(k)
            self.target[u] = k
        self.inner: dict[str, int] = {}   # reachable tokens inside a word
        self.final: dict[str, int] = {}   # and at its end, without the end mark
        lengths: dict[str, set[int]] = {}  # of either, by their first three symbols
        for token, i in vocab.items():
            if self.target[i] is not None:
                text = token.removesuffix(end_mark)
                (self.inner if text == token else self.final)[text] = i
                if len(text) > 2:
                    lengths.setdefault(text[:3], set()).add(len(text))
        self.lengths = {start: (*sorted(found, reverse=True), *_SHORT) for start, found in lengths.items()}

    def _arc(self, state: int, token: int) -> bool:
        while True:
            born = self.made[token]
            if born >= state:
                if not born:
                    return True
                token = self.left[token]  # a state that allows u gained uv with the merge
                continue
            label = self.label_of[state]
            gone = self.missing.get((label, token))
            if gone is not None and gone <= state:
                return False
            own = self.copies[label]
            older = bisect_right(own, born)
            state = own[older - 1] if older else self.copied_from[own[0]]

    def allows(self, state: int, token: int) -> bool:
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) >= _KEPT_ARCS:
                self.arcs.clear()
            known = self.arcs[state, token] = self._arc(state, token)
        return known

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, longest arcs tried first."""
        n, path, dead = len(word), [], set()
        inner, final, lengths, arcs, target = self.inner, self.final, self.lengths, self.arcs, self.target
        at, state, tried = 0, 0, 0
        while at < n:
            options = lengths.get(word[at:at + 3], _SHORT)
            for length in options[tried:] if tried else options:
                tried += 1
                end = at + length
                if end > n:
                    continue
                token = final.get(word[at:]) if end == n else inner.get(word[at:end])
                if token is not None:
                    allowed = arcs.get((state, token))
                    if allowed is None:
                        allowed = self.allows(state, token)
                    if allowed and not (dead and (end, target[token]) in dead):
                        path.append((at, state, tried, token))
                        at, state, tried = end, target[token], 0
                        break
            else:
                dead.add((at, state))
                at, state, tried, _ = path.pop()
        return [step[3] for step in path]


def _byte_symbols() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Tokenizer:
    """Encodes and decodes texts by a tokenizer file (JSON)."""

    def __init__(self, description: dict):
        model = description["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in description["added_tokens"]}
        self.labels = self.automaton.labels | {i: t for t, i in self.special.items()}
        self.marked = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = tokenizers.Tokenizer.from_str(json.dumps(description))
        pattern = next(p["pattern"]["Regex"] for p in description["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.symbols = _byte_symbols()
        self.known: dict[str, bytes] = {}      # ids of chunks
        self.piece_ids: dict[str, bytes] = {}  # and of the words in them

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a text without blanks, packed as little-endian 32-bit integers.

        The tokenizer file's own rules split it into words. For the letters up to
        U+0530, on which all Unicode versions agree, the pattern is applied here,
        which is faster."""
        if chunk.isascii():
            pieces = self.pieces.findall(chunk.lower())
        elif max(chunk) < "\u0530":
            pieces = self.pieces.findall("".join(map(str.lower, unicodedata.normalize("NFC", chunk))))
        else:
            normal = self.words.normalizer.normalize_str(chunk)
            pieces = [p for p, _ in self.words.pre_tokenizer.pre_tokenize_str(normal)]
            return b"".join(self._pack(self.automaton.encode(p)) for p in pieces)
        return b"".join([self.piece_ids.get(p) or self._piece(p) for p in pieces])

    def _piece(self, piece: str) -> bytes:
        """Ids of a lower-case word; many chunks differ only in case and punctuation."""
        symbols = piece
        if not piece.isalnum() or not piece.isascii():
            symbols = piece.encode().decode("latin-1").translate(self.symbols)
        packed = self._pack(self.automaton.encode(symbols))
        if len(self.piece_ids) >= _KEPT_WORDS:
            self.piece_ids.clear()
        if len(piece) < 100:
            self.piece_ids[piece] = packed
        return packed

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        out = []
        for part in self.marked.split(text) if self.special else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            for chunk in part.split() if not _SEPARATORS.search(part) else _BLANKS.split(part):
                packed = self.known.get(chunk)
                if packed is None:
                    packed = self._chunk(chunk)
                    if len(self.known) >= _KEPT_CHUNKS:
                        self.known.clear()
                    if len(chunk) < 100:
                        self.known[chunk] = packed
                out.append(packed)
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        return " ".join(map(self.labels.__getitem__, memoryview(packed).cast("I").tolist()))


@lru_cache(maxsize=2)
def _tokenizer(file_name: str) -> Tokenizer:
    """One compiled tokenizer per Python worker."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return Tokenizer(json.load(f))


def _share(spark: SparkSession, path: str) -> str:
    ship_package(spark)
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def _per_text(tokenizer_path: str, spark: SparkSession, values: Column, result: str, kind: pa.DataType,
              work: Callable[[Tokenizer, Any], Any]) -> Column:
    """``work`` on every value, a few megabytes at a time so that little is held as
    Python objects."""
    name = _share(spark, tokenizer_path)

    @F.arrow_udf(result)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(name)
        for batch in batches:
            slices = small_batches([pa.RecordBatch.from_arrays([batch], ["text"])])
            yield pa.concat_arrays([pa.array([work(tokenizer, v) for v in part["text"].to_pylist()], kind)
                                    for part in slices] or [pa.array([], kind)])
    return run(values)


def encoded(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Token ids of ``text`` as binary: little-endian unsigned 32-bit integers."""
    return _per_text(tokenizer_path, spark, text, "binary", pa.binary(), lambda t, text: t.encode(text or ""))


def decoded(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """The labels of packed token ids, joined by blanks."""
    return _per_text(tokenizer_path, spark, ids, "string", pa.string(), lambda t, ids: t.decode(ids or b""))


def encoded_and_decoded(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Both as a struct ``ids, decoded``, in one pass: a task then holds one tokenizer
    instead of two."""
    def both(tokenizer: Tokenizer, text: str | None) -> dict[str, bytes | str]:
        ids = tokenizer.encode(text or "")
        return {"ids": ids, "decoded": tokenizer.decode(ids)}
    return _per_text(tokenizer_path, spark, text, "struct<ids: binary, decoded: string>",
                     pa.struct([("ids", pa.binary()), ("decoded", pa.string())]), both)
