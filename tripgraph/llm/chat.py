"""Plain transcripts as chat turns: who speaks is recovered line by line with a hidden Markov model.

A transcript marks speakers unreliably: "User:", "Q:" or nothing at all. The
hidden states are a role and whether a line begins a turn; a line shows which
kind of marker it has, whether a blank line stands before it, whether it is a
question, and how long it is. The most probable sequence of states (Viterbi)
gives the turns, which are then rendered in one canonical form.

The model is learned by counting labelled lines. There are few different
observations, so counts are small whatever the number of lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ROLES = ("system", "user", "assistant")
STATES = [(role, begins) for role in ROLES for begins in (True, False)]
MARKER = re.compile(r"\s*[*#\[(<]*([A-Za-z]{1,12})[*\])>]*\s*[:>]\s*")
#: Names that speakers go by.
SPEAKERS = {
    "system": "system", "instructions": "system", "context": "system",
    "user": "user", "human": "user", "customer": "user", "question": "user", "me": "user", "q": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "agent": "assistant", "answer": "assistant", "model": "assistant", "a": "assistant",
}
TURN = "<|{role}|>\n{text}\n<|end|>\n"
TURNS = ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))


def marker(line: str) -> tuple[str, int]:
    """(the role that a line's marker names or "none", the marker's length)."""
    match = MARKER.match(line)
    role = SPEAKERS.get(match.group(1).lower()) if match else None
    return (role, match.end()) if role else ("none", 0)


def observed(lines: list[str]) -> list[tuple[str, ...]]:
    """What the model sees of each line: one value for each feature."""
    out, blank = [], "start"
    for line in lines:
        text = line.strip()
        out.append((f"marker {marker(line)[0]}", f"after {blank}", f"question {text.endswith('?')}", f"length {min(6, len(text).bit_length())}", f"empty {not text}"))
        blank = "text" if text else "blank"
    return out


@dataclass(frozen=True)
class Model:
    """Log probabilities: of the first state, from state to state, and of each feature value by state."""

    first: np.ndarray
    moves: np.ndarray
    shows: dict[str, np.ndarray]

    def states(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The most probable states of the lines."""
        seen = [sum((self.shows.get(value, 0.0) for value in line), np.zeros(len(STATES))) for line in observed(lines)]
        best, back = self.first + seen[0], []
        for shown in seen[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(0))
            best = ways.max(0) + shown
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return [STATES[k] for k in reversed(path)]


def counted(lines: list[str], states: list[tuple[str, bool] | None]) -> Counter:
    """(what, state before or feature value, state) -> times, of one labelled transcript; lines of unknown state count for nothing."""
    seen, before = Counter(), "first"
    for values, state in zip(observed(lines), states, strict=True):
        if state not in STATES:
            before = None
            continue
        name = str(STATES.index(state))
        if before:
            seen["move", before, name] += 1
        seen.update(("show", value, name) for value in values)
        before = name
    return seen


def model_of(seen: dict[tuple[str, str, str], int]) -> Model:
    n = len(STATES)
    start, moves = np.full(n, 0.1), np.full((n, n), 0.01)
    for k, (role, begins) in enumerate(STATES):
        for j, (before, _) in enumerate(STATES):
            moves[j, k] = 0.1 if begins or role == before else 1e-9  # a turn goes on in its own role
        start[k] = 0.1 if begins else 1e-9
    shows: dict[str, np.ndarray] = {}
    for (what, value, state), times in seen.items():
        if what == "show":
            shows.setdefault(value, np.full(n, 0.1))[int(state)] += times
        elif value == "first":
            start[int(state)] += times
        else:
            moves[int(value), int(state)] += times
    total: dict[str, np.ndarray] = {}
    for value, counts in shows.items():
        feature = value.split()[0]
        total[feature] = total.get(feature, 0) + counts
    return Model(np.log(start / start.sum()), np.log(moves / moves.sum(1, keepdims=True)),
                 {value: np.log(counts / total[value.split()[0]]) for value, counts in shows.items()})


def learned(labelled: DataFrame) -> Model:
    """The model of (transcript, states): ``states`` has each line's role, with a ``+`` before it where a turn begins.

    A role that is null or none of ROLES is unknown: its lines are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text, states in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if text is not None and states:
                    seen += counted(text.split("\n"), [(s.lstrip("+"), s[0] == "+") if s else None for s in states])
        keys = list(seen)
        yield pa.record_batch({name: pa.array([k[i] for k in keys], pa.string()) for i, name in enumerate(("what", "value", "state"))}
                              | {"n": pa.array([seen[k] for k in keys], pa.int64())})

    rows = (labelled.select("transcript", "states").mapInArrow(count, "what string, value string, state string, n long")
            .groupBy("what", "value", "state").agg(F.sum("n")).collect())
    return model_of({(what, value, state): n for what, value, state, n in rows})


def turns(transcript: str | None, model: Model) -> list[dict[str, str]]:
    """The turns of a transcript without their markers; none of a null or blank one."""
    out: list[dict[str, str]] = []
    lines = (transcript or "").split("\n")
    if not (transcript or "").strip():
        return out
    for line, (role, begins) in zip(lines, model.states(lines), strict=True):
        text = line[marker(line)[1]:] if begins else line
        if begins or not out:
            out.append({"role": role, "text": text})
        else:
            out[-1]["text"] += f"\n{text}"
    return [{"role": t["role"], "text": t["text"].strip()} for t in out]


def with_turns(transcripts: DataFrame, model: Model) -> DataFrame:
    """``transcripts`` (transcript, ...) with its ``turns`` (role, text) and the ``chat`` rendered from them."""
    @F.arrow_udf(TURNS)
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([turns(t, model) for t in texts.to_pylist()], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    before, after = TURN.split("{role}")
    between, end = after.split("{text}")
    rendered = F.transform("turns", lambda t: F.concat(F.lit(before), t["role"], F.lit(between), t["text"], F.lit(end)))
    return transcripts.withColumn("turns", parse("transcript")).withColumn("chat", F.array_join(rendered, ""))
