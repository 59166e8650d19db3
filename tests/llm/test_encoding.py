"""Codes, counts and packing agree with the tokenizer libraries. All texts are made up."""

import os
import random

import numpy as np
import pytest

from meteospark.llm.packing import best_fit_decreasing, pack_documents
from meteospark.llm.segments import ByteLevelEncoder
from meteospark.llm.sentencepiece_codec import Codec, encode_and_decode
from meteospark.llm.token_counts import TokenCounter, count_tokens

ODD = ["", " ", "  two  spaces ", "tab\tline\n\nend ", "日本 ▁ é😀", "<s> <0x41> </s>", "a\x00b", "word " * 3000, "x" * 3000]
PARTS = [*"  aehtins \n\t▁'.,0é日😀<>s/", "the", " in", "    ", "<s>", "https", "\r\n", "==", "ation"]


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def content(name: str) -> bytes:
    with open(os.path.join(folder(), name), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD + ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (50, None, None), (51, "same", "x"), (51, "same", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_codec_matches_the_library(texts):
    import sentencepiece

    model = content("piece_bpe_32k.model")
    library, own, counter = sentencepiece.SentencePieceProcessor(model_proto=model), Codec(model), TokenCounter(model)
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        code = own.encode(text)
        assert np.frombuffer(code, "<u4").tolist() == ids, text
        assert own.decode(code) == library.decode(ids)
        assert counter.counts([text]) == [len(ids) - 2]


def test_byte_level_ids_match_the_library(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    own = ByteLevelEncoder(content("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256})
    for text in [*texts, "a<|endoftext|> b"]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_row_is_encoded_and_counted(docs):
    counted = count_tokens(docs).collect()
    coded = encode_and_decode(docs).collect()
    assert len(counted) == len(coded) == docs.count()
    assert {r.doc_id: r.n_tokens for r in counted} == {r.doc_id: len(r.ids) // 4 - 2 for r in coded}
    assert {r.doc_id: r.decoded for r in coded}[50] == ""
    assert count_tokens(docs.limit(0)).count() == encode_and_decode(docs.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(3)
    lengths = [rng.randint(1, 99) for _ in range(500)]
    places, opened = best_fit_decreasing(lengths, 100)
    rooms: list[int] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        number, offset = places[i]
        fitting = [r for r in rooms if r >= lengths[i]]
        if fitting:
            assert rooms[number] == min(fitting) and offset == 100 - rooms[number]
            rooms[number] -= lengths[i]
        else:
            assert (number, offset) == (len(rooms), 0)
            rooms.append(100 - lengths[i])
    assert opened == len(rooms)


def test_pieces_cover_documents_and_fill_sequences_without_gaps(docs):
    rows = pack_documents(docs, window=64, pool=3).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.token_ids) == 4 * r.length
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    covered = sum(r.length for r in rows)
    assert covered == sum(r.doc_tokens for r in rows if r.start == 0)
    assert pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("space", [" ", "\n", " \n", "　", "\t\r"])
def test_long_white_space_keeps_its_ids(space):
    """Against the library of the same vocabulary that takes white space of any length."""
    from tokenizers import Tokenizer

    from meteospark.llm.runtime import vocabulary_file
    from meteospark.llm.segments import byte_level

    library = Tokenizer.from_str(vocabulary_file(None, "byte_bpe_50k.json").decode())
    encoder = byte_level(vocabulary_file(None, "byte_bpe_50k.tiktoken"), (("<|endoftext|>", 50256),))
    run = space * 12_000
    for text in (run, "a" + run, run + "b c", "a " + run + "b" + run + "1", "x" + run + "<|endoftext|>" + run + "\x1c.", "a b" * 20_000):
        assert encoder.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
    assert len(encoder.encode(space * 1_000_000)) > 0
