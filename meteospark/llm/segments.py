"""Cutting texts into segments that can be encoded apart, and byte-level encoding.

The SentencePiece vocabulary has no entry that runs from a character that isn't a space into a
space.  A text may therefore be cut before any single space that follows another
character, and the segments encoded apart.  Words repeat, so their codes are remembered.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Callable
from functools import lru_cache

#: A single space between two characters that are neither a space nor its stand-in.
BOUNDARY = re.compile("(?<=[^ ▁]) (?=[^ ▁])")

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def segments(text: str) -> list[str]:
    """The text cut at single spaces, which are left out."""
    if "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
        return BOUNDARY.split(text)
    return text.split(" ")


#: Memory of a ``Bounded`` table, and what an entry takes besides its word and value.
BOUND, ENTRY = 24 << 20, 70
#: Memory for the codes of segments, most of which come up again and cost much to work out.
SEGMENTS_BOUND = 96 << 20
#: Longer words are worked out anew each time.
LONGEST = 200

#: White space of the split pattern, in runs too long for the library that applies it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Bounded(dict):
    """Values by word within a fixed number of bytes; forgets all when they are used up."""

    def __init__(self, value: Callable, bound: int = BOUND):
        super().__init__()
        self.value, self.bound, self.room = value, bound, bound

    def __missing__(self, word):
        value = self.value(word)
        if len(word) <= LONGEST:
            self.room -= sys.getsizeof(word) + sys.getsizeof(value) + ENTRY
            if self.room < 0:
                self.clear()
                self.room = self.bound
            self[word] = value
        return value


class ByteLevelEncoder:
    """Ids of a byte-level vocabulary, as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes, special: dict[str, int]):
        import tiktoken

        vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens=special)
        self.vocabulary = vocabulary
        self.special = list(special)

    def encode(self, text: str) -> bytes:
        """The ids of a text; very long white space in it is encoded apart, with the same ids.

        The pattern takes a run of white space in one piece, save for its last character if
        text follows, which may belong to the next word; special strings end a text.
        """
        if len(text) < 10_000 or not LONG_SPACE.search(text):
            return self._encode(text)
        from array import array

        out, at = [], 0
        for run in LONG_SPACE.finditer(text):
            ends = run.end() == len(text) or text.startswith(tuple(self.special), run.end())
            stop = run.end() - (not ends)
            out += self._encode(text[at : run.start()]), array("I", self.encoding._encode_single_piece(text[run.start() : stop])).tobytes()
            at = stop
        return b"".join([*out, self._encode(text[at:])])

    def _encode(self, text: str) -> bytes:
        from array import array

        if any(s in text for s in self.special):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()


@lru_cache(maxsize=1)
def byte_level(ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> ByteLevelEncoder:
    """The encoder of a rank file; a Python process keeps the one it used last."""
    return ByteLevelEncoder(ranks, dict(special))
