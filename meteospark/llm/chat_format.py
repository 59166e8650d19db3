"""Turns and roles recovered from plain chat transcripts, in one canonical form.

A hidden Markov model reads a transcript line by line.  Its states say who speaks and
whether the line opens a turn or goes on with it.  It sees the speaker marker a line begins
with, if any, and whether the line asks a question.  The Viterbi path gives the roles.
"""

from __future__ import annotations

import re
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meteospark.llm.runtime import map_texts

ROLES = ("system", "user", "assistant")
#: Words that name a speaker at the start of a line, before a colon or a closing bracket.
MARKERS = {
    "system": "system|instructions?",
    "user": "user|human|customer|question|q|me",
    "assistant": "assistant|ai|bot|agent|answer|a|model",
}
MARKER = re.compile(r"\s*[\[<*#]*\s*(?:" + "|".join(f"(?P<{r}>{words})" for r, words in MARKERS.items()) + r")\s*[*]*\s*[:>\]]+[ \t]*", re.I)

STATES = [(role, opens) for role in ROLES for opens in (True, False)]
FIRST = {"system": 0.2, "user": 0.7, "assistant": 0.1}
#: How likely the next turn's role is, by the role of the turn before.
NEXT = {
    "system": {"system": 0.01, "user": 0.9, "assistant": 0.09},
    "user": {"system": 0.01, "user": 0.09, "assistant": 0.9},
    "assistant": {"system": 0.01, "user": 0.94, "assistant": 0.05},
}
GOES_ON = 0.6
#: Lines that open a turn carry their speaker's marker, another's, or none; questions by role.
OWN_MARKER, OTHER_MARKER, NO_MARKER = 0.88, 0.01, 0.1
STRAY_MARKER = 0.005
QUESTION = {"system": 0.02, "user": 0.4, "assistant": 0.1}

FORMATTED = T.StructType([T.StructField("roles", T.ArrayType(T.StringType())), T.StructField("rendered", T.StringType())])


def step(before: tuple[str, bool], after: tuple[str, bool]) -> float:
    if not after[1]:
        return log(GOES_ON) if before[0] == after[0] else -1e9
    return log((1 - GOES_ON) * NEXT[before[0]][after[0]])


STEPS = [[step(a, b) for a in STATES] for b in STATES]


def emission(state: tuple[str, bool], marker: str | None, question: bool) -> float:
    role, opens = state
    if opens:
        seen = NO_MARKER if marker is None else OWN_MARKER if marker == role else OTHER_MARKER
    else:
        seen = 1 - 3 * STRAY_MARKER if marker is None else STRAY_MARKER
    return log(seen) + log(QUESTION[role] if question else 1 - QUESTION[role])


def turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn on the likeliest path.

    Lines of white space say nothing about the speaker, so the path skips them.  They stay in
    the turn they lie in; those around a turn are left out.
    """
    lines = text.split("\n")
    spoken = [i for i, line in enumerate(lines) if line.strip()]
    if not spoken:
        return []
    found = [MARKER.match(lines[i]) for i in spoken]
    seen = [(m.lastgroup if m else None, lines[i].rstrip().endswith("?")) for m, i in zip(found, spoken)]
    best = [log(FIRST[role]) + emission((role, opens), *seen[0]) if opens else -1e9 for role, opens in STATES]
    back = []
    for observed in seen[1:]:
        came = [max(range(len(STATES)), key=lambda i, s=steps: best[i] + s[i]) for steps in STEPS]
        best = [best[i] + STEPS[j][i] + emission(STATES[j], *observed) for j, i in enumerate(came)]
        back.append(came)
    path = [max(range(len(STATES)), key=best.__getitem__)]
    for came in reversed(back):
        path.append(came[path[-1]])
    out: list[tuple[str, list[str]]] = []
    for at, i, end, marker in zip(reversed(path), spoken, [*spoken[1:], len(lines)], found):
        role, opens = STATES[at]
        if opens:
            out.append((role, [lines[i][marker.end() :] if marker else lines[i]]))
        else:
            out[-1][1].append(lines[i])
        out[-1][1].extend(lines[i + 1 : end])
    return [(role, "\n".join(part).strip()) for role, part in out]


def render(parts: list[tuple[str, str]]) -> str:
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in parts)


def format_transcripts(transcripts: DataFrame, id_col: str = "conv_id", text_col: str = "text") -> DataFrame:
    """One row per transcript: its id, the ``roles`` of its turns and the ``rendered`` chat.

    Null, empty and blank transcripts have no turns and render as an empty text.  Repeated
    rows are formatted alike; an empty table gives an empty result; other columns are ignored.
    """

    def make():
        def both(texts):
            parsed = [turns(t or "") for t in texts]
            return [[[role for role, _ in p] for p in parsed], [render(p) for p in parsed]]

        return both

    return map_texts(transcripts, make, FORMATTED, id_col, text_col)
