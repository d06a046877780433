"""Token ids of whole texts by a BPE tokenizer that lower-cases text and drops white space.

Such a tokenizer treats the words between white space one by one. So the
distinct words of many texts are merged at once, in arrays: each round makes
the best merge of every word. What they became is remembered for the next texts.
Words with signs or letters whose treatment depends on more than their bytes go
through the tokenizer's own library.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cartlens.llm.text import chunk_word_hashes, chunks, word_bounds

_CHUNK_BYTES = 1 << 21
_LONG_WORD = 64
_REMEMBERED = 800_000
_NO_MERGE = np.iinfo(np.int64).max
_WORD_END = "</w>"
#: How the tokenizer cuts words into parts.
_PART_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class WordTokenizer:
    """The text of a ``tokenizer.json`` file; ``encoder`` is built once in each worker."""

    definition: str

    @classmethod
    def read(cls, path: str) -> WordTokenizer:
        with open(path, encoding="utf-8") as file:
            found = cls(file.read())
        parts = json.loads(found.definition)
        steps = [step["type"] for step in (parts["normalizer"] or {}).get("normalizers", [])]
        rules = [step.get("pattern", {}).get("Regex") for step in (parts["pre_tokenizer"] or {}).get("pretokenizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or rules != [_PART_RULE, None]:
            raise ValueError(f"{path} does not cut words as expected")
        return found

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(self.definition)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts; lives inside one worker."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        vocabulary, letters = model["vocab"], _byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters])
        self.final = np.array([vocabulary[c + _WORD_END] for c in letters])
        self.size = len(vocabulary)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        codes = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        order = np.argsort(codes)
        self.codes, self.ranks = codes[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        #: Ranks of two bytes, the second one inside (0 to 255) or at the end of a part (256 to 511).
        ends = np.concatenate([self.inner, self.final])
        self.byte_ranks = self._rank(self.inner[:, None], ends[None, :])
        self._forget()

    def _forget(self) -> None:
        """Words seen before: their sorted hashes, where their ids begin, how many they are, and all ids."""
        self.hashes = np.empty(0, np.uint64)
        self.begins, self.counts, self.ids = (np.empty(0, np.int64) for _ in range(3))

    def _remember(self, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        begins = np.append(self.begins, len(self.ids) + np.cumsum(counts) - counts)
        hashes, counts = np.append(self.hashes, hashes), np.append(self.counts, counts)
        order = np.argsort(hashes)
        self.hashes, self.begins, self.counts = hashes[order], begins[order], counts[order]
        self.ids = np.append(self.ids, ids)

    def _library_ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = left * self.size + right
        place = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[place] == code, self.ranks[place], -1)

    def _merge(self, letters: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The token at the place where each begins, and -1 elsewhere, for parts that begin at ``firsts``."""
        count = len(letters)
        last = np.append(firsts[1:], count) - 1
        symbols = self.inner[letters]
        symbols[last] = self.final[letters[last]]
        after, before = np.arange(1, count + 1), np.arange(-1, count - 1)
        after[last], before[firsts] = count, -1

        def keys(places: np.ndarray, rank: np.ndarray | None = None) -> np.ndarray:
            """The lowest rank comes first, then the leftmost place."""
            right = after[places]
            if rank is None:
                rank = self._rank(symbols[places], symbols[np.minimum(right, count - 1)])
            return np.where((rank < 0) | (right == count), _NO_MERGE, (rank << 32) | places)

        ending = np.zeros(count, np.int64)
        ending[last] = 256
        waiting = keys(np.arange(count), self.byte_ranks[letters, np.append((letters + ending)[1:], 0)])
        while True:
            best = np.minimum.reduceat(waiting, firsts)
            best = best[best != _NO_MERGE]
            if not len(best):
                return symbols
            place = best & 0xFFFFFFFF
            gone = after[place]
            symbols[place] = self.merged[best >> 32]
            symbols[gone], waiting[gone] = -1, _NO_MERGE
            after[place] = after[gone]
            behind = after[place]
            before[behind[behind < count]] = place[behind < count]
            waiting[place] = keys(place)
            front = before[place]
            front = front[front >= 0]
            waiting[front] = keys(front)

    def _distinct(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the given words one after another, and how many each has."""
        lengths = ends - starts
        firsts = np.cumsum(lengths) - lengths
        letters = raw[np.arange(lengths.sum()) + np.repeat(starts - firsts, lengths)]
        behind = np.append(letters[1:], 0)
        pair = (letters == 0xC3) & (behind >= 0x9F) & (behind != 0xB7) & (behind < 0xC0)  # small Latin letters with marks
        plain = (letters > 0x20) & (letters < 0x7F) & (letters != ord("'")) | pair | np.append(False, pair[:-1])
        fast = np.logical_and.reduceat(plain, firsts) & (lengths <= _LONG_WORD)
        kind = np.where((letters >= ord("a")) & (letters <= ord("z")) | (letters >= 0x80), 1, 2)
        digit = (letters >= ord("0")) & (letters <= ord("9"))
        kind[digit] = 3
        cut = digit | (np.diff(kind, prepend=0) != 0)
        cut[firsts] = True
        chosen = np.repeat(fast, lengths)
        tokens = np.full(len(letters), -1)
        if chosen.any():
            tokens[chosen] = self._merge(letters[chosen], np.flatnonzero(cut[chosen]))
        counts = np.add.reduceat((tokens >= 0).astype(np.int64), firsts)
        tokens = tokens[tokens >= 0]
        if fast.all():
            return tokens, counts
        found = np.split(tokens, np.cumsum(counts)[:-1])
        for i in np.flatnonzero(~fast):
            found[i] = self._library_ids(raw[starts[i]:ends[i]].tobytes().decode())
            counts[i] = len(found[i])
        return np.concatenate(found), counts

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        texts = [text or "" for text in texts]
        # Names of special tokens only count as written, so lower-casing could make one.
        whole = {i: self._library_ids(text) for i, text in enumerate(texts) if "<|" in text}
        number = 0
        for raw, text_ends in chunks(("" if i in whole else t for i, t in enumerate(texts)), size=_CHUNK_BYTES):
            behind = np.append(raw[1:], 0)
            large = np.flatnonzero((raw == 0xC3) & (behind >= 0x80) & (behind <= 0x9E) & (behind != 0x97)) + 1
            raw = raw.copy()
            raw[large] += 0x20
            starts, ends = word_bounds(raw)
            hashes, first, same = np.unique(
                chunk_word_hashes(raw, starts, ends), return_index=True, return_inverse=True)
            if len(self.hashes) > _REMEMBERED:
                self._forget()
            new = ~np.isin(hashes, self.hashes, assume_unique=True)
            if new.any():
                ids, counts = self._distinct(raw, starts[first[new]], ends[first[new]])
                self._remember(hashes[new], counts, ids)
            place = np.searchsorted(self.hashes, hashes)[same]
            lengths = self.counts[place]
            words = np.append(0, np.cumsum(lengths))
            ids = self.ids[np.arange(words[-1]) + np.repeat(self.begins[place] - words[:-1], lengths)]
            for part in np.split(ids, words[np.searchsorted(starts, text_ends[:-1])]):
                yield whole.get(number, part)
                number += 1
