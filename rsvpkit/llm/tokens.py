"""Token ids of many texts, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

# The id that ends every document.
END_OF_DOCUMENT = 1
ID_BYTES = 4
# Words in each of two tables: when one is full it becomes the older one, and
# words met again move on from there.  This bounds a worker's memory.
REMEMBERED_WORDS = 300_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f"[{_LETTERS}]+")
_WORD_AND_MARK = re.compile(f"([{_LETTERS}]+)([.,|!?;:]+)")


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if array("H", [1]).tobytes()[0] == 0:
        packed.byteswap()
    return packed.tobytes()


def _is_latin(text: str) -> bool:
    """Whether the text has only characters that each have one lower-case form of their own."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    For such a tokenizer the ids of a text are the ids of its words in turn.
    A word of plain Latin letters goes straight to the tokenizer's merge
    model; any other word takes the tokenizer's full path.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}
        letters = [chr(c) for c in range(256) if _WORD.fullmatch(chr(c))]
        spelled = {c: "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in letters}
        self._spelling = str.maketrans(spelled)

    def _full(self, text: str) -> bytes:
        return as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        if _WORD.fullmatch(word):
            lower = word.lower()
            if lower != word:
                return self._learn(lower)
            return as_bytes([token.id for token in self._tokenizer.model.tokenize(word.translate(self._spelling))])
        if parts := _WORD_AND_MARK.fullmatch(word):
            return self._learn(parts[1]) + self._learn(parts[2])
        return self._full(word)

    def _learn(self, word: str) -> bytes:
        found = self._known.get(word)
        if found is None:
            found = self._older.get(word)
            if found is None:
                found = self._word(word)
            self._known[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids, as :func:`as_bytes` gives them."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known, self._older = {"": b""}, self._known
        if _is_latin(text):
            # The tokenizer would do the same, but so fewer distinct words are left.
            text = text.lower()
        known, words = self._known, text.replace("\n", " ").split(" ")
        for word in set(words).difference(known):
            self._learn(word)
        return b"".join([known[word] for word in words])


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encode_document(path: str, text: str | None) -> bytes:
    """A document's ids with the end id; a null text has only the end id."""
    return encoder(path).encode(text or "") + as_bytes([END_OF_DOCUMENT])
