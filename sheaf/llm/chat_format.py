"""Chat training examples: one per assistant turn, with all earlier turns as context.

An example is the conversation up to and including one assistant turn, written with
turn marks, plus the span of that reply; only this span is trained on. Turns after the
last reply end up in a closing example without a trainable span, so no turn is lost.

Layout: ``<s>`` opens a conversation, an assistant turn is its text followed by ``</s>``,
any other turn is ``[INST]role``, a line break, its text and ``[/INST]``. Marks that
occur inside texts or roles are escaped with a backslash, which can be undone exactly.

The examples of a conversation repeat its beginning, so their total length grows with
the square of its turns; they are produced one at a time and never gathered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
OPEN, CLOSE, ASK, ASKED = "<s>", "</s>", "[INST]", "[/INST]"
MARK = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
ESCAPED_MARK = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
TURN = re.compile(r"\[INST\](?P<role>[^\n]*)\n(?P<asked>.*?)\[/INST\]|(?P<reply>.*?)</s>", re.DOTALL)

BATCH_CHARS = 4_000_000
EXAMPLE = "conv_id long, example long, text string, loss_start long, loss_end long, last boolean"


def escape(text: str) -> str:
    """Marks inside a text get one more backslash after their first character."""
    return MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"\1\2\3", text)


def escape_role(role: str) -> str:
    """Like :func:`escape`, and kept on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def examples(turns: Iterable[tuple[str | None, str | None]]) -> Iterator[tuple[str, int, int, bool]]:
    """``(text, loss_start, loss_end, last)`` for each reply of one conversation, in order."""
    turns = [(role or "", text or "") for role, text in turns]
    replies = [i for i, (role, _) in enumerate(turns) if role == ASSISTANT]
    context = OPEN
    for i, (role, text) in enumerate(turns):
        body = escape(text)
        if role == ASSISTANT:
            start = len(context)
            context += body + CLOSE
            yield context, start, start + len(body), i == len(turns) - 1
        else:
            context += f"{ASK}{escape_role(role)}\n{body}{ASKED}"
    if not replies or replies[-1] != len(turns) - 1:
        yield context, len(context), len(context), True


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The turns of an example, read back from its text."""
    for m in TURN.finditer(text, len(OPEN)):
        if m["reply"] is None:
            yield unescape_role(m["role"]), unescape(m["asked"])
        else:
            yield ASSISTANT, unescape(m["reply"])


def _format_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [part.split()[0] for part in EXAMPLE.split(",")]
    rows, chars = [], 0
    for batch in batches:
        for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
            for i, example in enumerate(examples((t["role"], t["text"]) for t in turns)):
                rows.append((conv_id, i, *example))
                chars += len(example[0])
                if chars > BATCH_CHARS:
                    yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})
                    rows, chars = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training examples of all conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns go by ``turn``, missing numbers first, ties by role and text; repeated rows are
    repeated turns. Missing texts and roles are empty; rows without ``conv_id`` form one
    conversation. The examples of a conversation are adjacent and in order within a
    partition. ``loss_start`` and ``loss_end`` are code points of ``text``.
    """
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    return conversations.mapInPandas(_format_batches, EXAMPLE)


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    loss, loss_chars, formatted = hashlib.sha256(), 0, 0
    for batch in batches:
        rows = []
        for conv_id, text, start, end, last in zip(
            batch["conv_id"], batch["text"], batch["loss_start"], batch["loss_end"], batch["last"]
        ):
            reply = unescape(text[start:end])
            loss.update(reply.encode("utf-8", "replace"))
            loss_chars += len(reply)
            formatted += len(text)
            if last:
                turns = list(read_turns(text))
                digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode("utf-8", "replace"))
                rows.append((conv_id, len(turns), digest.hexdigest(), loss_chars, loss.hexdigest(), formatted))
                loss, loss_chars, formatted = hashlib.sha256(), 0, 0
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from the formatted text.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line break, text, line break per
    turn), ``loss_chars, loss_sha256`` (all trainable text) and ``formatted_chars``. It
    shows that formatting loses nothing and trains on each reply once.
    """
    return format_conversations(turns).mapInPandas(
        _read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
