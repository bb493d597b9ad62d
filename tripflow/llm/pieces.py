"""Encode and decode text with a merge-type SentencePiece vocabulary.

The encoder gives exactly the tokens that merging would, without merging
whole texts.  An Aho-Corasick automaton finds the longest piece at a position;
the shorter ones that it begins with come after it.  A piece may follow another
only when merging the two pieces' characters anew gives those two pieces again.
When no piece fits, the encoder steps back and marks the position in a bitfield
of failed positions, so none is tried twice.

Pieces never run from one word into the next, so words are encoded one by
one and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tripflow.llm.corpus import texts

SPACE = "▁"  # how pieces write a space
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED = 300_000  # words per Python worker
LONG_WORD = 64
NEVER = float("-inf")  # the score of two parts that make no piece
SCHEMA = "doc_id bigint, ids binary, decoded string"


class _Coded(dict):
    """Pieces as ids; a character without a piece becomes the ids of its bytes."""

    def __init__(self, ids: dict[str, int], byte_ids: list[int]):
        super().__init__({piece: np.array([i], "<u4").tobytes() for piece, i in ids.items()})
        self.byte_ids = byte_ids

    def __missing__(self, character: str) -> bytes:
        return np.array([self.byte_ids[b] for b in character.encode("utf-8")], "<u4").tobytes()


class Encoder:
    """Encodes text to ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
        self.ids = {self.library.id_to_piece(i): i for i in range(size) if not special(i)}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.coded = _Coded(self.ids, [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces that run across words are not supported")
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.reach = max(map(len, self.ids))
        self.prefixes: dict[str, str] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.first = np.array([self.library.bos_id()], "<u4").tobytes()
        self.last = np.array([self.library.eos_id()], "<u4").tobytes()

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text, by merging the best-scored pair again and again."""
        parts = list(text)
        score = self.scores.get
        pairs = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NEVER:
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def compatible(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can stand after ``before`` ("" at the start)."""
        known = self.fits.get((before, piece))
        if known is None:
            if len(self.fits) > 2_000_000:
                self.fits.clear()
            known = self.fits[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def shorter(self, piece: str) -> str:
        """The next shorter piece that ``piece`` begins with; an unknown character stands alone."""
        known = self.prefixes.get(piece)
        if known is None:
            known = self.prefixes[piece] = piece[: self.matches.longest_prefix(piece[:-1]) or 1] if len(piece) > 1 else ""
        return known

    def pieces(self, word: str) -> list[str]:
        """Pieces of one word by backtracking over the longest matches."""
        longest, fits, reach = self.matches.longest_prefix, self.fits.get, self.reach
        failed = bytearray(len(word) + 1)
        taken: list[str] = []
        at, before = 0, ""
        piece = word[: longest(word[:reach]) or 1]
        while True:
            while piece and (failed[at + len(piece)] or not (fits((before, piece)) or self.compatible(before, piece))):
                piece = self.shorter(piece)
            if piece:
                taken.append(piece)
                at += len(piece)
                if at == len(word):
                    return taken
                before = piece
                ahead = word[at : at + reach]
                piece = ahead[: longest(ahead) or 1]
            else:
                failed[at] = 1
                last = taken.pop()
                at -= len(last)
                before, piece = taken[-1] if taken else "", self.shorter(last)

    def word(self, word: str) -> bytes:
        found = b"".join(map(self.coded.__getitem__, self.pieces(word)))
        if len(word) <= LONG_WORD:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` between the begin and end ids."""
        if not text:
            return self.first + self.last
        known, word = self.words.get, self.word
        marked = SPACE + text.replace(" ", SPACE)
        return b"".join([self.first, *[known(w) or word(w) for w in WORDS.findall(marked)], self.last])

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per row: doc_id, ids and the text decoded from them.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null text
    counts as empty: its ids are the begin and end ids alone.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, under 1 MB

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model.value)
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                ids = [own.encode(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())], names=["doc_id", "ids", "decoded"])

    return texts(docs).mapInArrow(encoded, SCHEMA)
