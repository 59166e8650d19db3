"""Token counts of documents under a SentencePiece vocabulary.

Texts travel to the tokenizer in batches of a bounded number of bytes and only counts
come back.  Texts are cut at spaces where no vocabulary entry can span the cut; the
segments of a batch that aren't known yet are encoded together, each once.
"""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meteospark.llm.runtime import map_texts, vocabulary_file
from meteospark.llm.segments import ENTRY, LONGEST, SEGMENTS_BOUND, segments

COUNTS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])


class TokenCounter:
    """Counts tokens without begin and end ids."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, int] = {}
        self.held = 0

    def counts(self, texts: list[str]) -> list[int]:
        if self.held > SEGMENTS_BOUND:
            self.known.clear()
            self.held = 0
        cut = [segments(t) for t in texts]
        new = list({s for parts in cut for s in parts if s not in self.known})
        self.known.update(zip(new, map(len, self.processor.encode(new, num_threads=1))))
        totals = [sum(map(self.known.__getitem__, parts)) for parts in cut]
        for segment in new:
            if len(segment) > LONGEST:
                del self.known[segment]
            else:
                self.held += sys.getsizeof(segment) + ENTRY
        return totals


@lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None, model: str = "piece_bpe_32k.model", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` of UTF-8 and ``n_tokens``.

    Null texts count as empty and have no tokens.  Repeated rows are counted each; an
    empty table gives an empty result; other columns are ignored.
    """
    content = vocabulary_file(tokenizer_dir, model)

    def make():
        tokens = counter(content)

        def count(texts):
            texts = [t or "" for t in texts]
            return [[len(t.encode()) for t in texts], tokens.counts(texts)]

        return count

    return map_texts(docs, make, COUNTS, id_col, text_col)
