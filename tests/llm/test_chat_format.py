"""Roles recovered from made-up transcripts."""

from meteospark.llm.chat_format import format_transcripts, turns


def test_markers_and_missing_markers():
    chat = "System: be brief\nUser: hello\nhow are you?\nAssistant: fine\n\nmore\nHuman: bye"
    assert turns(chat) == [("system", "be brief"), ("user", "hello\nhow are you?"), ("assistant", "fine\n\nmore"), ("user", "bye")]
    assert [r for r, _ in turns("Q: what?\nA: this\nQ: why?\nA: so")] == ["user", "assistant"] * 2


def test_blank_lines_stay_within_turns():
    chat = "\nUser: first\n\n\nsecond\n\nAssistant:\n\ndef f():\n    a = 1\n  \n    return a\n\n"
    assert turns(chat) == [("user", "first\n\n\nsecond"), ("assistant", "def f():\n    a = 1\n  \n    return a")]


def test_odd_transcripts(spark):
    rows = [(1, None, "x"), (2, " \n", "x"), (3, "no marker", None), (3, "no marker", None), (None, "Bot: hi", "x")]
    found = format_transcripts(spark.createDataFrame(rows, "conv_id long, text string, roles string")).collect()
    assert sorted((str(r.conv_id), r.roles) for r in found) == [("1", []), ("2", []), ("3", ["user"]), ("3", ["user"]), ("None", ["assistant"])]
    assert found[0].rendered == ""
