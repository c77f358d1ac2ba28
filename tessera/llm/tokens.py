"""Token ids of whole texts by a tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import functools
import os
import string
from array import array
from collections.abc import Iterable, Iterator, Sequence

# Words kept with their ids in each Python worker. The first ones a worker meets hold nearly
# all frequent words; others are forgotten after use.
_KEPT_WORDS = 300_000
# Bytes of text put together at once; bounds the memory in use.
_BYTES_AT_ONCE = 1_000_000
_LONGEST_TAIL = 4
# Punctuation marks after words that are kept with their ids.
_KEPT_TAILS = 10_000
# Words without capitals and punctuation, kept for the other spellings of the same word.
_KEPT_STEMS = 200_000
# Every character below this one is a single, composed letter with a simple lower case.
_BEYOND_LATIN = "\u0130"


def _byte_letters() -> dict[int, int]:
    """The printable characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, other bytes for the
    characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + i for i, byte in enumerate(others)}


class WordStore:
    """Puts texts together from the ids of their words, encoding each new word once.

    A subclass says how a text splits into words whose tokens never cross their
    borders, and how new words are encoded.
    """

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def learn(self, words: list[bytes]) -> Iterable[bytes]:
        """The ids of each word as little-endian unsigned 32-bit bytes."""
        raise NotImplementedError

    def encode(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit bytes."""
        first = 0
        while first < len(texts):
            end, size = first, 0
            while end < len(texts) and (end == first or size + len(texts[end]) <= _BYTES_AT_ONCE):
                size += len(texts[end])
                end += 1
            yield from self._encode(texts[first:end])
            first = end

    def _encode(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        known = self._known
        words = [self.split(text) for text in texts]
        new = [w for w in set().union(*words) if w not in known]
        room = max(0, _KEPT_WORDS - len(known))
        known.update(zip(new, self.learn(new), strict=True))
        for own in words:
            yield b"".join([known[w] for w in own])
        for word in new[room:]:
            del known[word]


class WordEncoder(WordStore):
    """Encodes texts for byte-level tokenizers in lower case that drop white space.

    Plain Latin words go straight to the merge model; all others take the whole way.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._tails: dict[str, bytes] = {"": b""}
        self._stems: dict[str, bytes] = {}

    def learn(self, words: list[bytes]) -> Iterable[bytes]:
        return (self._word(word.decode()) for word in words)

    def _word(self, word: str) -> bytes:
        plain = word.rstrip(string.punctuation)
        tail = word[len(plain):]
        if (not plain.isalpha() or len(tail) > _LONGEST_TAIL
                or not plain.isascii() and max(plain) >= _BEYOND_LATIN):
            return self._whole(word)
        after = self._tails.get(tail)
        if after is None:
            after = self._whole(tail)
            if len(self._tails) < _KEPT_TAILS:
                self._tails[tail] = after
        lower = plain.lower()
        ids = self._stems.get(lower)
        if ids is None:
            ids = self._stem(lower)
            if len(self._stems) < _KEPT_STEMS:
                self._stems[lower] = ids
        return ids + after

    def _stem(self, lower: str) -> bytes:
        if not lower.isascii():
            lower = lower.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(lower)]).tobytes()

    def _whole(self, word: str) -> bytes:
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition, shared by all tasks of a Python worker."""
    return WordEncoder(definition)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
