"""Fill-in-the-middle output against a plain computation, on made-up rows."""

import hashlib

from meteospark.llm.infilling import PIECE, fill_in_middle


def rearranged(doc_id, text: str | None) -> tuple:
    """Length, form, lengths of prefix and middle, and output of one document."""
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def made_up_rows() -> list[tuple]:
    odd = [None, "", " ", "x", "a <P> marker", "<S>", "<M", "<", "𝄞é漢" * 50, "é" * PIECE, "\r\n\0\n" * 3, " " * 3_000_000, "long text " * 200_000]
    rows = [(i, odd[i % len(odd)]) for i in range(40) if i < len(odd) or len(odd[i % len(odd)] or "") < 10_000]
    return [*rows, *((i, f"<{i}> " + "words of document " * (i % 700)) for i in range(100, 400)), (None, "no id"), (7, "same id"), (7, "same id")]


def test_output_and_restored_text_match_plain_computation(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, form string, number int").repartition(5)
    expected = sorted((str(i), *rearranged(i, t), t or "") for i, t in rows)
    assert {e[2] for e in expected} == {"plain", "psm", "spm"}
    found = fill_in_middle(docs).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == expected

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    digests = fill_in_middle(docs, digests=True).collect()
    assert sorted((str(r[0]), *map(str, r[1:])) for r in digests) == sorted((e[0], *map(str, e[1:5]), sha(e[5]), sha(e[6])) for e in expected)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
