"""Convert conversations into training examples using prefix-target expansion.

Each assistant turn produces one example. The preceding turns form the context, and the loss is
computed on that reply only. Uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.columns import text_or_empty

# Conversations whose examples may exceed this many characters in total are split across tasks.
CHARS_PER_TASK = 1 << 27


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a conversation as ``begin`` followed by ``turn_start role role_end text turn_end`` for each turn.

    Roles and text are escaped by doubling backslashes and inserting a backslash after the first character
    of each marker or ``reserved`` string: ``</s>`` becomes ``<\/s>``. This prevents marker injection
    and is fully reversible.
    """

    begin: str = "<s>"
    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<unk>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "Control strings need at least two characters, and no backslash"
            )
        for index, marker in enumerate(self._markers):
            others = self._markers[:index] + self._markers[index + 1 :]
            prefixes = tuple(marker[:length] for length in range(1, len(marker)))
            if any(marker in other for other in others) or any(
                token.endswith(prefixes) for token in self._markers
            ):
                raise ValueError(
                    f"The marker {marker!r} overlaps with a marker, so turns would be ambiguous"
                )

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.begin, self.turn_start, self.role_end, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        """The markers and reserved strings, none of which can appear in escaped text."""
        return *self._markers, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"(?s)(?=\\|{'|'.join(map(_quote_regex, self.controls))}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turn: Column) -> Column:
        """Format a turn given as a struct of ``role`` and ``text``."""
        role = self.escape(turn.role)
        text = self.escape(turn.text)
        return F.concat(
            F.lit(self.turn_start),
            role,
            F.lit(self.role_end),
            text,
            F.lit(self.turn_end),
        )

    def parse(self, example: Column) -> Column:
        """Parse a formatted example into an array of (``role``, ``text``) structs."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, self.role_end, 1)
            text = F.substring_index(
                F.substring_index(turn, self.role_end, -1), self.turn_end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.filter(
            F.split(example, _quote_regex(self.turn_start)), lambda _, index: index > 0
        )
        return F.transform(turns, parse_turn)

    def reply(self) -> Column:
        """Extract and unescape the text covered by the loss mask of an ``expand_replies`` row."""
        escaped_reply = F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
        return self.unescape(escaped_reply)


class Examples(NamedTuple):
    """Training examples, split into two DataFrames with disjoint conversations.

    ``together`` is partitioned by ``conv_id``, so grouping it by conversation needs no shuffle.
    ``spread`` contains the conversations that were too large for a single task.
    """

    together: DataFrame
    spread: DataFrame


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    chars_per_task: int = CHARS_PER_TASK,
) -> DataFrame:
    """Build one training example per reply from ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``n_turns`` (the example's turn count), the formatted ``text``, the loss mask
    range [``loss_start``, ``loss_end``) in zero-based code points, and ``is_whole`` (whether the example
    includes the final turn). With ``keep_unanswered``, a conversation that does not end in a reply
    produces an extra example with an empty mask, so no turn is dropped.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Null roles and text become empty strings.
    Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces no examples. A conversation must fit in a single
    row, since its last example is one row. ``chars_per_task`` controls task size and does not affect the results.
    """
    small_examples, large_examples = expand_by_size(
        turns,
        template,
        trained_role=trained_role,
        keep_unanswered=keep_unanswered,
        chars_per_task=chars_per_task,
    )
    return small_examples.unionByName(large_examples)


def expand_by_size(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    chars_per_task: int = CHARS_PER_TASK,
) -> Examples:
    """Return the ``expand_replies`` rows split by conversation size, for per-conversation processing downstream.

    Output size grows quadratically with conversation length, so the examples of a large conversation are
    distributed across tasks in chunks, each carrying only the turns it needs.
    """
    conversations = _aggregate_turns(turns, template, trained_role, keep_unanswered)
    chunk_size = F.greatest(F.floor(chars_per_task / F.col("n_chars")), F.lit(1))
    fits_one_task = F.size("ends") <= chunk_size

    chunk_starts = F.explode(F.sequence(F.lit(1), F.size("ends"), chunk_size))
    chunks = (
        conversations.where(~fits_one_task)
        .withColumn("first", chunk_starts)
        .withColumn("ends", F.slice("ends", "first", chunk_size))
    )
    repartitioned = chunks.withColumn(
        "turns", F.slice("turns", 1, F.array_max("ends"))
    ).repartition("conv_id", "first")
    return Examples(
        _explode_examples(conversations.where(fits_one_task), template),
        _explode_examples(repartitioned, template),
    )


def _aggregate_turns(
    turns: DataFrame, template: ChatTemplate, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """Aggregate each conversation into its sorted, formatted ``turns``, ``n_chars`` and example end positions."""
    message = F.struct(
        text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    sortable_turn = F.struct(F.col("turn").isNull(), "turn", message.alias("said"))
    markup_length = len(template.turn_start + template.role_end + template.turn_end)
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable_turn))["said"].alias("said"),
        F.sum(F.length(message.role) + F.length(message.text) + markup_length).alias(
            "n_chars"
        ),
    )

    def format_turn(turn: Column) -> Column:
        return F.struct(
            template.render(turn).alias("text"),
            (turn.role == trained_role).alias("is_reply"),
        )

    def is_example_end(position: Column) -> Column:
        return (F.element_at("said", position).role == trained_role) | (
            (position == F.size("said")) & keep_unanswered
        )

    end_positions = F.filter(F.sequence(F.lit(1), F.size("said")), is_example_end)
    derived_columns = {
        "turns": F.transform("said", format_turn),
        "ends": end_positions,
        "n_all": F.size("said"),
    }
    return conversations.withColumns(derived_columns).drop("said")


def _explode_examples(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Explode each row into one example per position in ``ends``."""
    prefix = F.array_join(F.slice("turns", 1, "n_turns")["text"], "")
    examples = conversations.withColumn("n_turns", F.explode("ends")).withColumns(
        {
            "text": F.concat(F.lit(template.begin), prefix),
            "last": F.element_at("turns", F.col("n_turns")),
        }
    )
    # In the last turn, role_end is followed only by the escaped text and the turn_end marker.
    turn_end_length = len(template.turn_end)
    target_length = (
        F.length(F.substring_index("last.text", template.role_end, -1))
        - turn_end_length
    )
    loss_end = F.length("text") - turn_end_length
    return examples.select(
        *("conv_id", "n_turns", "text"),
        (loss_end - F.when(F.col("last.is_reply"), target_length).otherwise(0)).alias(
            "loss_start"
        ),
        loss_end.alias("loss_end"),
        (F.col("n_turns") == F.col("n_all")).alias("is_whole"),
    )
