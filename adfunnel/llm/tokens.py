"""Token ids of whole text columns, equal to the tokenizer's own but encoded once per distinct word.

For tokenizers that treat white space only as a separator, a text's ids are the
ids of its words in a row.  Words repeat, so each worker encodes a word once
and keeps its ids in a bounded cache; the ids of a column are then gathered
with numpy.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adfunnel.llm.words import LOWER, SEPARATORS, text_bytes

CACHED_WORDS = 400_000

# Lower-case letters of one or two UTF-8 bytes that the fast path encodes.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

# ASCII punctuation but the apostrophe, which can open a contraction.
PUNCTUATION = re.escape("".join(c for c in string.punctuation if c != "'"))

SPACED = LOWER.copy()
SPACED[SEPARATORS] = ord(" ")


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start : start + length]`` of every pair, joined."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class WordTokenizer:
    """Encodes text columns with a tokenizer file whose pre-tokenizer drops white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.as_bytes = str.maketrans({c: split(c)[0][0] for c in LETTERS})
        self.plain = re.compile(f"([{LETTERS}]+)([{PUNCTUATION}]*)")
        self.cache: dict[str, bytes] = {}
        if self.tokenizer.encode("a b\nc", add_special_tokens=False).ids != list(
            chain.from_iterable(self.tokenizer.encode(x, add_special_tokens=False).ids for x in "abc")
        ):
            raise ValueError(f"{path} keeps white space; its ids depend on more than the single word")

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word that is new; letters and the punctuation after them are encoded apart."""
        lower = word.lower()
        if parts := self.plain.fullmatch(lower):
            letters, rest = parts.groups()
            tokens = self.tokenizer.model.tokenize(letters if letters.isascii() else letters.translate(self.as_bytes))
            ids = array("I", [t.id for t in tokens]).tobytes()
            return ids + self._encode_words([rest])[0] if rest else ids
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        found = list(map(self.cache.get, words))
        for k, ids in enumerate(found):
            if ids is None:
                found[k] = self.cache[words[k]] = self._encode_word(words[k])
        return found

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows (unsigned 32-bit) and each row's first id, plus the end; null reads as empty."""
        data, bounds = text_bytes(column)
        if not len(data):
            return np.empty(0, dtype=np.uint32), np.zeros(len(bounds), dtype=np.int64)
        marked = np.flatnonzero(pc.match_substring_regex(pc.fill_null(column, ""), r"<\|").to_numpy(zero_copy_only=False))
        data = SPACED[data]
        space = data == ord(" ")
        letter = (data >= ord("a")) & (data <= ord("z"))
        starts = ~space
        starts[1:] &= space[:-1]
        # A full stop or comma between a letter and a space is a token of its own.
        point = (data[1:-1] == ord(".")) | (data[1:-1] == ord(","))
        starts[1:-1] |= point & letter[:-2] & space[2:]
        rows = bounds[:-1][bounds[:-1] < len(data)]
        starts[rows] = True
        starts[0] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts, len(data))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
        row = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary.cast(pa.string()))
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        joined = pc.binary_join(row, "\n")[0].as_py()
        distinct = self._encode_words(re.sub(" *\n *", "\n", joined.strip(" ")).split("\n"))
        lengths = np.fromiter(map(len, distinct), dtype=np.int64, count=len(distinct)) // 4
        codes = words.indices.to_numpy()
        counts = lengths[codes]
        ids = ragged_take(np.frombuffer(b"".join(distinct), dtype=np.uint32), (np.cumsum(lengths) - lengths)[codes], counts)
        first = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, bounds)]
        return self._with_specials(column, marked, ids, first) if len(marked) else (ids, first)

    def _with_specials(self, column, marked, ids, first) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may spell a special token are encoded by the tokenizer itself, before case is folded."""
        rows = [ids[a:b] for a, b in zip(first, first[1:])]
        for k in marked:
            rows[k] = np.array(self.tokenizer.encode(column[int(k)].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
        return np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once per worker process."""
    return WordTokenizer(path)
