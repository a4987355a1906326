"""Chat transcripts as training text, from a declarative template.

A template names the control strings around a turn, which roles may follow which, and whose
text bears loss. The roles run through this finite-state machine, and each conversation becomes
segments of text, each with its loss flag. Control strings inside roles and texts are escaped,
so that the formatted text can be read back exactly.

Everything is a built-in expression; turns are gathered once, by conversation. A conversation
becomes one text, so it must fit a row, however many conversations there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import let


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, in which order roles may speak, and whose words are learned.

    Control strings begin with a character that they hold only once, and have no backslash.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    loss_roles: Sequence[str] = ("assistant",)
    next_roles: Mapping[str, Sequence[str]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end


def escaped(text: Column, template: ChatTemplate) -> Column:
    """Backslashes doubled, and each control string as a backslash and its number."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for number, control in enumerate(template.controls):
        text = F.replace(text, F.lit(control), F.lit(f"\\{number}"))
    return text


def unescaped(text: Column, template: ChatTemplate) -> Column:
    """The text before escaping."""
    def restored(part: Column) -> Column:
        for number, control in enumerate(template.controls):
            part = F.replace(part, F.lit(f"\\{number}"), F.lit(control))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), restored), "\\")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), conversation: str = "conv_id",
    turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation: (conversation, n_turns, misplaced_turn, segments, formatted).

    ``segments`` holds (text, loss) in order, and ``formatted`` their texts joined.
    ``misplaced_turn`` is the number, from 0, of the first turn whose role may not follow the
    one before, null if the order is right. Turns go by their number, null first; turns of
    equal number by role and text, repeated rows each for itself. Null roles and texts are
    empty. An empty table gives an empty result.
    """
    said = F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    allowed = F.create_map(*(
        item for state, roles in template.next_roles.items() for item in (F.lit(state), F.array(*map(F.lit, roles)))))
    follows = lambda before, now: F.coalesce(F.array_contains(F.try_element_at(allowed, before), now), F.lit(False))
    roles = F.transform("turns", lambda t: t["role"])
    in_order = F.transform(roles, lambda now, i: follows(
        F.when(i == 0, F.lit("")).otherwise(F.get(F.col("turns"), i - 1)["role"]), now))
    misplaced = F.array_position(in_order, F.lit(False)).cast("long")

    segment = lambda words, loss: F.struct(words.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn_start), escaped(t["role"], template), F.lit(template.text_start)), F.lit(False)),
        segment(escaped(t["text"], template), t["role"].isin(*template.loss_roles)),
        segment(F.lit(template.turn_end), F.lit(False)))))
    return gathered.select(
        F.col("conversation").alias(conversation), F.size("turns").cast("long").alias("n_turns"),
        F.when(misplaced > 0, misplaced - 1).alias("misplaced_turn"), segments.alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parsed_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) of each turn of a formatted conversation."""
    quoted = lambda control: rf"\Q{control}\E"
    parts = F.split(formatted, quoted(template.turn_end))  # the last one, after the last turn, is empty
    read = lambda part: let(F.split(part, quoted(template.text_start)), lambda halves: F.struct(
        unescaped(F.substr(halves[0], F.lit(len(template.turn_start) + 1)), template).alias("role"),
        unescaped(halves[1], template).alias("text")))
    return F.transform(let(parts, lambda p: F.slice(p, F.lit(1), F.size(p) - 1)), read)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Sizes and digests of all conversations, read back from their formatted text and segments."""
    rows = format_conversations(turns, template)
    spoken = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")
    rows = rows.withColumn("read", parsed_turns(F.col("formatted"), template)).withColumn("learned", learned)
    return rows.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "misplaced_turn")
