"""Chat formatting: conversations as training text with a loss mask.

A declarative :class:`ChatTemplate` names the control strings, the turn order (a
finite-state machine whose states are named after the last role) and the roles
whose text counts toward the loss.  All work is done by DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REJECTED = "(rejected)"


def _turn_order() -> dict[str, dict[str, str]]:
    return {
        "": {"system": "system", "user": "user"},
        "system": {"user": "user"},
        "user": {"assistant": "assistant"},
        "assistant": {"user": "user", "tool": "tool"},
        "tool": {"assistant": "assistant", "tool": "tool"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """``transitions`` maps a state to the roles it accepts and the states they
    lead to; "" is the start.  Control strings must begin with ``<|``."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    transitions: dict[str, dict[str, str]] = field(default_factory=_turn_order)
    final_states: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not (self.turn_start.startswith("<|") and self.turn_end.startswith("<|")):
            raise ValueError("control strings must begin with <|")


def escape(text: Column) -> Column:
    r"""Break every ``<|`` by a backslash (``<\|``; ``<\|`` becomes ``<\\|``), so
    that no text can hold a control string.  :func:`unescape` undoes it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """As :func:`escape`, and a line feed (which ends the role) becomes ``</``."""
    return F.replace(F.regexp_replace(role, r"<(\\*)([|/])", r"<\\$1$2"), F.lit("\n"), F.lit("</"))


def _unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(role, F.lit("</"), F.lit("\n")), r"<\\(\\*)([|/])", "<$1$2")


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id`` from rows of (conv_id, turn, role, text).

    Returns ``segments`` (text, loss) in order, ``formatted`` (their texts
    joined), ``n_turns``, ``valid`` (the turn order ends in a final state) and
    ``error_turn`` (index of the first turn the machine rejects, else null).
    Conversations with a wrong turn order are formatted too.

    A null text or role is empty; a null ``conv_id`` is a conversation of its own.
    Turns of equal number stand in order of role, then text; repeated rows are all
    kept.  Other columns are ignored.  No rows give no rows.  A conversation is one
    training example, so its turns meet in one value (2 GB at most in Spark).
    """
    t = template or ChatTemplate()
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), text("role").alias("role"), text("text").alias("text")))).alias("turns"))
    moves = F.create_map(*[F.lit(x) for state, roles in t.transitions.items()
                           for role, to in roles.items() for x in (f"{state}\n{role}", to)])
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("seen"))

    def step(at: Column, turn: Column) -> Column:
        to = F.coalesce(F.try_element_at(moves, F.concat(at["state"], F.lit("\n"), turn["role"])),
                        F.lit(REJECTED))
        return F.struct(to.alias("state"),
                        (at["seen"] + F.when(to == REJECTED, 0).otherwise(1)).alias("seen"))

    def emit(turn: Column) -> Column:
        piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(t.turn_start), _escape_role(turn["role"]), F.lit("\n")), F.lit(False)),
            piece(escape(turn["text"]), turn["role"].isin(*t.loss_roles)),
            piece(F.lit(t.turn_end + "\n"), F.lit(False)))

    end = F.aggregate("turns", start, step)
    return (grouped
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), end.alias("end"),
                    F.flatten(F.transform("turns", emit)).alias("segments"))
            .select("conv_id", "n_turns", F.col("end.state").isin(*t.final_states).alias("valid"),
                    F.when(F.col("end.state") == REJECTED, F.col("end.seen")).alias("error_turn"),
                    "segments", F.array_join("segments.text", "").alias("formatted")))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped."""
    t = template or ChatTemplate()
    blocks = F.split(formatted, re.escape(t.turn_start))
    tail = len(t.turn_end) + 1

    def parse(block: Column) -> Column:
        head = F.instr(block, "\n")
        return F.struct(
            _unescape_role(F.substring(block, F.lit(1), head - 1)).alias("role"),
            unescape(F.substring(block, head + 1, F.length(block) - head - tail)).alias("text"))

    return F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), parse)


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def formatted_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format every conversation and describe what can be read back from the
    output: digests of the turns and of the text under the loss mask."""
    done = format_conversations(turns, template)
    back = F.transform(read_turns(F.col("formatted"), template),
                       lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return (done
            .withColumns({"back": back, "loss": read_loss_text(F.col("segments"))})
            .select("conv_id", F.size("back").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("back", "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"),
                    "valid", "error_turn"))


def chat_training_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every formatted conversation of the ``conversations`` table."""
    return formatted_digests(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
