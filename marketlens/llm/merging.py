"""Byte-pair encoding of many words at once on ragged numpy arrays.

All words of a batch lie in one flat symbol array.  In each step every word
applies its own lowest-ranked pair, all words at the same time; a word
without a mergeable pair leaves the arrays.  The symbols that survive are the
word's tokens.

The vocabulary file is one whose pre-tokens never cross white space and whose
last symbol in a word carries an end-of-word suffix.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

NO_PAIR = np.iinfo(np.int32).max
SLICE = 16_384  # words whose arrays fit the processor's cache

# The split pattern of the vocabulary file, with the line end that separates words here.
PRE_TOKEN = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

# From here on letter classes differ between Unicode versions; such words are split by the tokenizer itself.
FIRST_VERSIONED = "\u0530"


def ragged(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, mapped to the byte."""
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    own = [c for c in letters if ord(c) < 256]
    others = sorted(set(range(256)) - {ord(c) for c in own})
    return {c: ord(c) for c in own} | dict(zip((c for c in letters if ord(c) >= 256), others))


class WordEncoder:
    """Encodes white-space-free words with the merges of one vocabulary file (its JSON text)."""

    def __init__(self, vocabulary_json: str) -> None:
        settings = json.loads(vocabulary_json)
        model = settings["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.bytes = byte_alphabet()
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, byte in self.bytes.items():
            self.inner[byte], self.last[byte] = ids[letter], ids[letter + suffix]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(ids.values()) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every sequence and their numbers, from its symbols; each length is at least 1."""
        ids, counts = np.empty(len(symbols), np.int32), lengths.copy()
        home = np.cumsum(lengths) - lengths
        which = np.arange(len(lengths))
        rank = np.full(len(symbols), NO_PAIR)
        rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
        rank[np.cumsum(lengths) - 1] = NO_PAIR
        while len(which):
            lowest = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths)
            open_ = lowest != NO_PAIR
            if not open_.all():
                done = np.repeat(~open_, lengths)
                ids[ragged(lengths[~open_], home[which[~open_]])] = symbols[done]
                counts[which[~open_]] = lengths[~open_]
                symbols, rank = symbols[~done], rank[~done]
                which, lengths, lowest = which[open_], lengths[open_], lowest[open_]
                if not len(which):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # in a run such as "aaaa" pairs overlap: take every other one from the left
            first = np.diff(at, prepend=-2) != 1
            if not first.all():
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            gone = np.zeros(len(symbols), bool)
            gone[at + 1] = True
            rank[at] = rank[at + 1]  # NO_PAIR marks the end of a sequence or an unknown pair
            ends = np.cumsum(lengths)
            lengths = lengths - np.diff(np.cumsum(gone)[ends - 1], prepend=0)
            new = at - np.cumsum(gone)[at]
            symbols, rank = symbols[~gone], rank[~gone]
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(lengths) - 1] = True
            touched = np.concatenate([new, new[new > 0] - 1])
            touched = touched[~last[touched]]
            rank[touched] = self.ranks(symbols[touched], symbols[touched + 1])
            rank[last] = NO_PAIR
        keep = ragged(counts, home)
        return ids[keep], counts

    def _split(self, words: list[str]) -> list[str]:
        """Pre-tokens of all words, a line end after each word."""
        out: list[str] = []
        plain: list[str] = []

        def flush() -> None:
            if plain:
                text = unicodedata.normalize("NFC", "\n".join(plain) + "\n").replace("Σ", "σ").lower()
                out.extend(PRE_TOKEN.findall(text))
                plain.clear()

        for word in words:
            if word.isascii() or max(word) < FIRST_VERSIONED:
                plain.append(word)
            else:
                flush()
                parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
                out.extend(bytes(map(self.bytes.__getitem__, p)).decode() for p, _ in parts)
                out.append("\n")
        flush()
        return out

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and the number of each word's tokens."""
        parts = [self._encode(words[i:i + SLICE]) for i in range(0, len(words), SLICE)]
        ids, counts = zip(*parts, (np.empty(0, np.int32), np.empty(0, np.int64)))
        return np.concatenate(ids), np.concatenate(counts)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        special = {i: self.tokenizer.encode(w, add_special_tokens=False).ids
                   for i, w in enumerate(words) if "<" in w and any(s in w for s in self.special)}
        parts = self._split(["" if i in special else w for i, w in enumerate(words)] if special else words)
        raw = np.frombuffer((" ".join(parts) + " ").encode(), np.uint8)
        ends = np.flatnonzero(raw == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        mark = raw[starts] == 10
        word = (np.cumsum(mark) - mark)[~mark]
        starts, lengths = starts[~mark], (ends - starts)[~mark]
        symbols = self.inner[raw[ragged(lengths, starts)]]
        symbols[np.cumsum(lengths) - 1] = self.last[raw[starts + lengths - 1]]
        ids, counts = self.merge(symbols, lengths) if len(lengths) else (np.empty(0, np.int32), lengths)
        numbers = np.bincount(word, counts, len(words)).astype(np.int64)
        if special:
            pieces = np.split(ids, np.cumsum(numbers)[:-1])
            for i, own in special.items():
                pieces[i], numbers[i] = np.array(own, np.int32), len(own)
            ids = np.concatenate(pieces)
        return ids, numbers


@lru_cache(maxsize=2)
def word_encoder(vocabulary_json: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    return WordEncoder(vocabulary_json)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words of all texts as codes into their distinct words, with each text's number of words.

    Texts are cut at ASCII white space only; other white space stays inside a
    word and is dropped when the word is split further.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    numbers = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = parts.flatten().dictionary_encode()
    return coded.indices.to_numpy(), numbers, coded.dictionary.to_pylist()
