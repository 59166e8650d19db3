"""Encoding and decoding with a merge-type SentencePiece vocabulary.

Merging repeatedly joins the best-scored adjacent pair.  Its result is the one sequence of
vocabulary entries in which every two neighbours, merged afresh from their characters,
come out as the same two entries.  The encoder looks for that sequence directly: it takes
the longest entry at a position (found for all positions by one Aho-Corasick pass), goes on
to shorter ones while the entry and the one before it aren't compatible, and steps back when
none is left.  A bit field marks positions from which the rest can't be reached again.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meteospark.llm.runtime import map_texts, vocabulary_file
from meteospark.llm.segments import SEGMENTS_BOUND, Bounded, segments

SPACE = "▁"
REMEMBERED_PAIRS = 1_000_000
#: Stands for no entry; id 0 is the unknown entry, which no text contains.
NONE = 0
ENCODED = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])


class Codec:
    """Encodes to little-endian unsigned 32-bit ids, and decodes them."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.begin, self.end = vocabulary.bos_id(), vocabulary.eos_id()
        self.piece = [vocabulary.id_to_piece(i) for i in range(size)]
        self.length = [len(p) for p in self.piece]
        self.score: dict[str, float] = {}
        self.id: dict[str, int] = {}
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [b""] * size
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.piece):
            if vocabulary.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif vocabulary.is_unknown(i):
                self.bytes[i] = " ⁇ ".encode()
            elif not vocabulary.is_control(i) and not vocabulary.is_unused(i):
                self.bytes[i] = piece.replace(SPACE, " ").encode()
                self.id[piece], self.score[piece] = i, vocabulary.get_score(i)
                self.automaton.add_word(piece, (len(piece) - 1, i))
        self.automaton.make_automaton()
        #: For each entry the longest other entry that it begins with, or NONE.
        self.shorter = [next((self.id[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.id), NONE) for p in self.piece]
        self.compatible: dict[int, bool] = {}
        self.known = Bounded(self._segment, SEGMENTS_BOUND)

    def merged(self, text: str) -> list[str]:
        """The entries that merging leaves of a short text."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                s = score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, last: int, entry: int) -> bool:
        """Whether merging leaves these two neighbours (or the first entry alone) as they are."""
        if len(self.compatible) >= REMEMBERED_PAIRS:
            self.compatible.clear()
        pair = [self.piece[i] for i in (last, entry) if i != NONE]
        self.compatible[last << 32 | entry] = fits = self.merged("".join(pair)) == pair
        return fits

    def _entries(self, longest: list[int]) -> list[int]:
        """The entries of a text, given the longest one that begins at each position."""
        n, position, taken, last = len(longest), 0, [], NONE
        closed = 0
        compatible, length, shorter = self.compatible.get, self.length, self.shorter
        entry = longest[0]
        while True:
            while entry != NONE:
                end = position + length[entry]
                if not closed >> end & 1:
                    fits = compatible(last << 32 | entry)
                    if self._fit(last, entry) if fits is None else fits:
                        break
                entry = shorter[entry]
            if entry != NONE:
                taken.append(entry)
                if end == n:
                    return taken
                position, last, entry = end, entry, longest[end]
            elif taken:
                # Nothing fits here after the last entry: close the position, try a shorter one before it.
                closed |= 1 << position
                position -= length[last]
                entry = shorter[taken.pop()]
                last = taken[-1] if taken else NONE
            else:
                raise ValueError("no sequence of entries covers the text")

    def _segment(self, segment: str) -> bytes:
        """Ids of a segment and the space before it; characters outside the vocabulary become their bytes."""
        from array import array

        text = SPACE + segment.replace(" ", SPACE)
        longest = [NONE] * len(text)
        for end, (before, entry) in self.automaton.iter(text):
            longest[end - before] = entry
        if NONE not in longest:
            return array("I", self._entries(longest)).tobytes()
        ids, start = [], 0
        for i in [i for i, entry in enumerate(longest) if entry == NONE] + [len(text)]:
            if start < i:
                ids += self._entries(longest[start:i])
            if i < len(text):
                ids += [self.byte_ids[b] for b in text[i].encode()]
            start = i + 1
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text, with the begin and end ids."""
        inner = b"".join(map(self.known.__getitem__, segments(text))) if text else b""
        return self.begin.to_bytes(4, "little") + inner + self.end.to_bytes(4, "little")

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, without the space that encoding puts before it."""
        from array import array

        text = b"".join(map(self.bytes.__getitem__, array("I", ids))).decode(errors="replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def encode_and_decode(
    docs: DataFrame, tokenizer_dir: str | None = None, model: str = "piece_bpe_32k.model", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``ids`` (binary, little-endian unsigned 32-bit, with
    begin and end ids) and ``decoded``, the text that these ids stand for.

    Null texts count as empty: their ids are begin and end alone.  Repeated rows are encoded
    each; an empty table gives an empty result; other columns are ignored.
    """
    content = vocabulary_file(tokenizer_dir, model)

    def make():
        own = codec(content)

        def both(texts):
            ids = [own.encode(t or "") for t in texts]
            return [ids, [own.decode(i) for i in ids]]

        return both

    return map_texts(docs, make, ENCODED, id_col, text_col)
