"""Byte-level BPE encoding and decoding of whole texts.

Encoding fills a table over the prefixes of each piece of text. A sequence of
tokens is what BPE produces exactly when each neighbouring pair of tokens is
(no merge crosses their border), so every prefix has one last token that fits
the encoding of what stands before it. An automaton over the vocabulary lists
the tokens that end at each position, a pair test picks the one that fits, and
following the chosen tokens back from the end gives the ids, in time linear in
the text, however long a piece is.

Null texts count as empty and give no ids. Repeated rows are encoded alike, and
other columns are kept as they are.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

# Up to U+024F: letters, numbers and white space, as Unicode classes them.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
# How byte-level vocabularies cut a text into pieces before any merge, for texts of those characters.
PIECES = re.compile(rf" ?[{LETTERS}]+| ?[{NUMBERS}]+|'(?:[stmd]|re|ve|ll)| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
OTHER_CHARACTERS = re.compile("[^\0-ɏ]")
# Pieces remembered by one worker process in each of two generations, the longest
# piece worth it, and the token pairs remembered.
KNOWN_PIECES, KNOWN_LENGTH, KNOWN_PAIRS = 150_000, 40, 250_000
# Ids decoded at once: the steps need about a hundred bytes for each.
DECODED_IDS = 1 << 18


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take,
    in order, the characters from 256 on.
    """
    letters, spare = {}, 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            letters[chr(byte)] = byte
        else:
            letters[chr(spare)] = byte
            spare += 1
    return letters


class Remembered(dict):
    """What `compute` gives for recent keys. When full, the entries become the
    older generation, from which those still in use are taken over."""

    def __init__(self, compute, limit: int, longest: int):
        self.compute, self.limit, self.longest, self.older = compute, limit, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class PrefixEncoder:
    """Encodes and decodes with one byte-level vocabulary (the text of its JSON file)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        # Tokens as strings of one character per byte.
        plain = {t: "".join(chr(letters[c]) for c in t) for t in spec["model"]["vocab"] if t not in added}
        ids = {text: spec["model"]["vocab"][t] for t, text in plain.items()}
        self.added = added
        self.at_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.cut = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (plain[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            token = ids[left + right]
            self.merged[ids[left], ids[right]] = rank
            self.parts.setdefault(token, (ids[left], ids[right]))
            self.rank.setdefault(token, rank)
        self.ids = ids
        self.ending = ahocorasick.Automaton()
        for text, token in ids.items():
            self.ending.add_word(text, (token, len(text)))
        self.ending.make_automaton()
        # All tokens' bytes in one row, and where each begins.
        texts = {token: text.encode("latin-1") for text, token in ids.items()}
        texts |= {token: text.encode() for text, token in added.items()}
        in_order = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.pool = np.frombuffer(b"".join(in_order), np.uint8)
        self.sizes = np.array([len(t) for t in in_order])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known = Remembered(self.encode_piece, KNOWN_PIECES, KNOWN_LENGTH)
        # Whether two tokens fit, by left * len(sizes) + right: one number takes half the memory of a pair.
        self.pairs: dict[int, bool] = {}

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that stand at one end of a token while it is built, each
        with the rank of the merge that takes it up."""
        out: list[tuple[int, float]] = [(token, float("inf"))]
        while token in self.parts:
            until = self.rank[token]
            token = self.parts[token][side]
            out.append((token, until))
        return out

    def fit(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between two neighbouring tokens alone.

        A merge crosses the border if it comes before either symbol is taken
        up within its own token. Of equal merges the leftmost goes first, so
        a tie is lost to the left token but won against the right one.
        """
        starts = self._border(right, 0)
        for a, a_until in self._border(left, 1):
            for b, b_until in starts:
                rank = self.merged.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode_piece(self, piece: str) -> bytes:
        """The piece's ids as 32-bit integers in a row."""
        text = piece.encode().decode("latin-1")
        if text in self.ids:
            return array("i", [self.ids[text]]).tobytes()
        # last[i]: the last token of the prefix that ends with byte i; last[-1] stands for the empty prefix.
        last, size = [None] * len(text) + [-1], [0] * len(text)
        pairs, many = self.pairs, len(self.sizes)
        for end, (token, length) in self.ending.iter(text):
            if last[end] is None:
                left = last[end - length]
                pair = left * many + token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= KNOWN_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = left < 0 or self.fit(left, token)
                if fits:
                    last[end], size[end] = token, length
        out, end = [], len(text) - 1
        while end >= 0:
            out.append(last[end])
            end -= size[end]
        out.reverse()
        return array("i", out).tobytes()

    def pieces(self, text: str) -> list[str]:
        if not OTHER_CHARACTERS.search(text):
            return PIECES.findall(text)
        return [text[start:end] for _, (start, end) in self.cut.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers in a row."""
        if not self.added:
            return b"".join(map(self.known.__getitem__, self.pieces(text)))
        return b"".join(array("i", [self.added[part]]).tobytes() if part in self.added else
                        b"".join(map(self.known.__getitem__, self.pieces(part))) for part in self.at_added.split(text))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of several runs of ids; the i-th ends before ids[ends[i]]."""
        slices = [ids[at:at + DECODED_IDS] for at in range(0, len(ids), DECODED_IDS)]
        data = np.empty(sum(int(self.sizes[some].sum()) for some in slices), np.uint8)
        cuts, at, done = np.zeros(len(ends) + 1, np.int64), 0, 0
        for some in slices:
            sizes = self.sizes[some]
            to = np.cumsum(sizes)
            data[done:done + to[-1]] = self.pool[np.repeat(self.starts[some] - to + sizes, sizes) + np.arange(to[-1])]
            first, last = np.searchsorted(ends, [at, at + len(some)], "right")
            cuts[first + 1:last + 1] = done + to[ends[first:last] - at - 1]
            at, done = at + len(some), done + int(to[-1])
        texts = pa.StringArray.from_buffers(len(ends), pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # ids that end within a character
            return pa.array([str(data[a:b], "utf-8", "replace") for a, b in pairwise(cuts)], pa.string())
        return texts


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> PrefixEncoder:
    """One encoder per worker process, kept from batch to batch."""
    return PrefixEncoder(vocabulary)


def _vocabulary(df: DataFrame, path: str):
    """The vocabulary file's text, sent once to each executor (its size doesn't grow with the data)."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the token ids of each whole text, as an array of ints."""
    vocabulary = _vocabulary(df, vocabulary_path)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        bpe = encoder(vocabulary.value)
        found, ends = bytearray(), [0]
        for t in texts:
            found += bpe.encode(t.as_py() or "")
            ends.append(len(found) // 4)
        flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    return df.withColumn(ids, token_ids(F.col(text)))


def decode(df: DataFrame, vocabulary_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds the text that each array of token ids stands for; null ids give an empty text."""
    vocabulary = _vocabulary(df, vocabulary_path)

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        ends = np.cumsum([len(row) if row.is_valid else 0 for row in rows])
        return encoder(vocabulary.value).decode(rows.flatten().to_numpy(), ends)

    return df.withColumn(text, decoded(F.col(ids)))
