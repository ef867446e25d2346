"""Chat turns from plain transcripts.

A transcript is text in which speakers take turns, marked in many ways or not at
all. A hidden Markov model reads it line by line. Its states are the roles, each
as the first or a later line of a turn; what it sees of a line is the kind of
speaker marker, whether an empty line came before, and its length. The most
likely path (Viterbi) gives the turns, which are then rendered in one format.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinloom.session import ship_library

ROLES = ("system", "user", "assistant")
# Usual speaker names by role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "q", "question", "customer", "me", "client"),
    "assistant": ("assistant", "ai", "a", "answer", "bot", "agent", "model"),
}
_ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names}
_MARKER = re.compile(r"^\s*(?:[#>*\[<-]+\s*)?([^\W\d_]{1,20})\s*(?:[\]>]\s*:?|\*\*\s*:|:\s*\*\*|:)\s*")
MARKERS = (*ROLES, "other", "no")
LENGTHS = (40, 120, 250, 500)
MAX_TRAINING_TRANSCRIPTS = 2_000


def read_line(line: str, after_gap: bool) -> tuple[int, str]:
    """The observation number of a line, and the line without a known speaker's marker."""
    found = _MARKER.match(line)
    role = _ROLE_OF.get(found[1].lower(), "other") if found else "no"
    rest = line[found.end() :] if found and role != "other" else line
    length = int(np.searchsorted(LENGTHS, len(rest)))
    return (MARKERS.index(role) * 2 + after_gap) * (len(LENGTHS) + 1) + length, rest


def _lines(text: str | None) -> Iterator[tuple[int, str]]:
    gap = False
    for line in (text or "").split("\n"):
        if line.strip():
            yield read_line(line, gap)
        gap = not line.strip()


@dataclass(frozen=True)
class TurnModel:
    """Log probabilities of states at the start, between lines, and of observations in each state."""

    start: np.ndarray
    step: np.ndarray
    seen: np.ndarray

    def path(self, observations: list[int]) -> list[int]:
        """The most likely states of a transcript's lines."""
        score, back = self.start + self.seen[:, observations[0]], []
        for observation in observations[1:]:
            ways = score[:, None] + self.step
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + self.seen[:, observation]
        states = [int(score.argmax())]
        for best in reversed(back):
            states.append(int(best[states[-1]]))
        return states[::-1]


def fit_turns(transcripts: Iterable[tuple[str, list[str]]]) -> TurnModel:
    """Count transitions and observations in transcripts with a known role for every line that is not empty.

    A turn is taken to go on while the role stays the same. One pseudo-count
    stands in for what was not seen.
    """
    states, observations = 2 * len(ROLES), len(MARKERS) * 2 * (len(LENGTHS) + 1)
    start, step, seen = np.ones(states), np.full((states, states), 0.1), np.full((states, observations), 0.1)
    for text, roles in transcripts:
        before = None
        for (observation, _), role in zip(_lines(text), roles, strict=True):
            state = 2 * ROLES.index(role)
            if before is None:
                start[state] += 1
            else:
                state += before // 2 == state // 2
                step[before, state] += 1
            seen[state, observation] += 1
            before = state
    for role in range(len(ROLES)):
        step[:, 2 * role + 1][[s // 2 != role for s in range(states)]] = 1e-9  # a turn does not go on after another's
    return TurnModel(*(np.log(m / m.sum(axis=-1, keepdims=True)) for m in (start, step, seen)))


def parse(text: str | None, model: TurnModel) -> list[dict[str, str]]:
    """The turns of a transcript, without speaker markers."""
    lines = list(_lines(text))
    turns: list[dict[str, str]] = []
    for state, (_, line) in zip(model.path([o for o, _ in lines]) if lines else [], lines, strict=True):
        if state % 2 == 0 or not turns:
            turns.append({"role": ROLES[state // 2], "text": line})
        else:
            turns[-1]["text"] += "\n" + line
    return turns


def render(turns: list[dict[str, str]]) -> str:
    """Turns in the canonical format."""
    return "".join(f"<|{turn['role']}|>\n{turn['text']}\n<|end|>\n" for turn in turns)


def format_transcripts(
    transcripts: DataFrame,
    labelled: DataFrame,
    id_column: str = "transcript_id",
    text_column: str = "text",
    max_training: int = MAX_TRAINING_TRANSCRIPTS,
) -> DataFrame:
    """Every transcript's ``turns`` (role, text) and their canonical rendering ``chat``.

    ``labelled`` holds transcripts with ``line_roles``, a role for every line
    that is not empty; at most ``max_training`` of them, chosen by hash, are
    learnt from, and those with an unknown or missing role are left out. Null
    and empty transcripts have no turns, repeated rows are each formatted, a
    null id stays null, an empty table gives no rows, and other columns are
    ignored.
    """
    ship_library(transcripts.sparkSession)
    known = F.forall("line_roles", lambda r: F.coalesce(r.isin(*ROLES), F.lit(False)))
    training = (
        labelled.where(F.col(text_column).isNotNull() & F.col("line_roles").isNotNull() & known)
        .select(text_column, "line_roles")
        .orderBy(F.xxhash64(text_column))
        .limit(max_training)
    )
    model = fit_turns((row[text_column], row["line_roles"]) for row in training.collect())

    def chat_rows(batches):
        for batch in batches:
            turns = [parse(text.as_py(), model) for text in batch.column("text")]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(turns, kind), pa.array([render(t) for t in turns], pa.string())],
                names=[id_column, "turns", "chat"],
            )

    kind = dict(transcripts.dtypes)[id_column]
    texts = transcripts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(chat_rows, f"{id_column} {kind}, turns array<struct<role: string, text: string>>, chat string")
