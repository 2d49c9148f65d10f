"""Token counts and token ids of whole texts, word by word.

Both tokenizer kinds split a text into words before they merge bytes, and never
merge across words.  Texts repeat their words, so each word is tokenised once
per task and looked up afterwards; results equal the tokenizer library's.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, islice

from tokenizers import Tokenizer

#: Words whose tokens a task keeps.  A full table keeps its first half: common words come early.
CACHED_WORDS = 500_000

# Up to U+024F and in common punctuation, the classes of characters are written out here; texts
# with other characters are split by the tokenizer library.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼-¾"
_SPACE = "\t-\r \u0085\u00a0"
_plain = re.compile("[\\x00-ɏ‐-‧]*").fullmatch
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_spaced_words = re.compile(
    f"{_CONTRACTIONS}| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
).findall
_bare_words = re.compile(f"{_CONTRACTIONS}|[{_LETTER}]+|[{_NUMBER}]|[^{_SPACE}{_LETTER}{_NUMBER}]+").findall


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON of tokenizer ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    hidden = [b for b in range(256) if b not in shown]
    return letters | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Exact token counts of every prefix of a text under a byte-level BPE tokenizer.

    A word's encoding ends in exactly one token that can follow the encoding of
    what stands before it.  So the counts of all prefixes follow from shorter
    ones, and one pass over a word yields them all.
    """

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        letters = _byte_letters()
        self._specials = [t["content"] for t in spec["added_tokens"]]
        special = "|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
        self._split_specials = re.compile(f"({special})").split if special else None
        tokens = [bytes(letters[c] for c in t) for t in spec["model"]["vocab"] if t not in self._specials]
        self._tokens = set(tokens)
        lengths: dict[int, set[int]] = {}
        for token in tokens:
            lengths.setdefault(token[-1], set()).add(len(token))
        self._lengths = {last: sorted(found, reverse=True) for last, found in lengths.items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self._ranks = {tuple(bytes(letters[c] for c in side) for side in m): rank for rank, m in enumerate(merges)}
        self._words: dict[str, bytes | tuple[int, ...]] = {}
        self._neighbours: dict[tuple[bytes, bytes], bool] = {}

    def count(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of ``text``, and the code points of its leading words that hold ``limit`` tokens at most."""
        words = self._text_words(text)
        known = self._words
        try:
            counts = [known[w][-1] for w in words]
        except KeyError:
            counts = [self._word(w)[-1] for w in words]
        total = sum(counts)
        if total <= limit:
            return total, len(text)
        fitting = bisect_right(list(accumulate(counts)), limit)
        return total, sum(map(len, words[:fitting]))

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of text[:1], text[:2] and so on, each as if it were encoded alone."""
        out: list[int] = []
        before, since, previous = 0, 0, ""  # tokens so far, end of the last special token, last word
        for word in self._text_words(text):
            if word in self._specials:
                head = text[since:len(out)]
                start = before - self._total(head)
                out += [start + self._total(head + word[:k]) for k in range(1, len(word))] + [before + 1]
                before, since, previous = before + 1, len(out), ""
                continue
            counts = [before + n for n in self._word(word)]
            if previous.isspace() and word[0].isspace():  # the prefix ends in one longer run of spaces
                counts[0] = before - self._word(previous)[-1] + self._word(previous + word[0])[-1]
            if len(word) == 3 and word in _CONTRACTIONS.split("|"):  # an apostrophe and a letter so far
                counts[1] = before + 2
            before += self._word(word)[-1]
            out += counts
            previous = word
        return out

    def _total(self, text: str) -> int:
        return sum(self._word(w)[-1] for w in self._split(text))

    def _text_words(self, text: str) -> list[str]:
        if self._split_specials and any(s in text for s in self._specials):
            parts = self._split_specials(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._split(part))]
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        if _plain(text):
            return _spaced_words(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def _word(self, word: str) -> bytes | tuple[int, ...]:
        """Token counts after each code point of a word, the special tokens' being 1 at their end."""
        counts = self._words.get(word)
        if counts is None:
            if len(self._words) >= CACHED_WORDS:
                self._words = _first_half(self._words)
            counts = self._words[word] = bytes([1]) if word in self._specials else self._solve(word)
        return counts

    def _solve(self, word: str) -> bytes | tuple[int, ...]:
        data = word.encode()
        counts, last = [0] * (len(data) + 1), [0] * (len(data) + 1)
        for end in range(1, len(data) + 1):
            for length in self._lengths[data[end - 1]]:
                start = end - length
                if start < 0 or (token := data[start:end]) not in self._tokens:
                    continue
                if not start or self._can_follow(data[start - last[start]:start], token):
                    counts[end], last[end] = counts[start] + 1, length
                    break
        ends = [end for end in range(1, len(data) + 1) if end == len(data) or data[end] & 0xC0 != 0x80]
        found = [counts[end] for end in ends]
        return bytes(found) if max(found) < 256 else tuple(found)

    def _can_follow(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens together are encoded as just these two."""
        pair = (left, right)
        known = self._neighbours.get(pair)
        if known is None:
            if len(self._neighbours) >= CACHED_WORDS:
                self._neighbours = _first_half(self._neighbours)
            known = self._neighbours[pair] = self._merged(left + right) == [left, right]
        return known

    def _merged(self, data: bytes) -> list[bytes]:
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self._ranks.get(p, len(self._ranks)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self._ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


class WordTokenizer:
    """Token ids of whole texts under a tokenizer that lower-cases text and drops its white space."""

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._specials = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self._words: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The text's ids without begin and end tokens, as unsigned 32-bit little-endian numbers."""
        if not _plain(text) or any(s in text for s in self._specials) or not unicodedata.is_normalized("NFC", text):
            return _packed(self._library.encode(text, add_special_tokens=False).ids)
        words = _bare_words(text.lower())
        known = self._words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            self._learn(words)
            return b"".join([self._words[w] for w in words])

    def _learn(self, words: list[str]) -> None:
        if len(self._words) >= CACHED_WORDS:
            self._words = _first_half(self._words)
        new = [w for w in dict.fromkeys(words) if w not in self._words]
        encoded = self._library.encode(" ".join(new), add_special_tokens=False)
        ids: list[list[int]] = [[] for _ in new]
        for word, token in zip(encoded.word_ids, encoded.ids):
            ids[word].append(token)
        self._words.update(zip(new, map(_packed, ids)))


def _first_half(table: dict) -> dict:
    return dict(islice(table.items(), len(table) // 2))


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def shared_counter(tokenizer_json: str) -> PrefixCounter:
    """One counter for a Python worker, so that later tasks find the words of earlier ones."""
    return PrefixCounter(tokenizer_json)


@lru_cache(maxsize=1)
def shared_tokenizer(tokenizer_json: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_json)
