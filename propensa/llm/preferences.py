"""Formatting preference pairs for training, in built-in expressions.

A chosen and a rejected conversation usually begin alike. Their longest common run of leading turns
is rendered once, as the prompt, and what follows in each becomes a completion with a loss mask.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    length,
    lit,
    repeat,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from propensa.llm.frames import unused_column_name

UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``. The default is ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """The turns as one text."""
        return _concat_turns(
            turns,
            lambda turn: concat(
                self._header(turn), self._body(turn), lit(self.separator)
            ),
        )

    def mask(self, turns: Column) -> Column:
        """A ``0`` or ``1`` for each character of the rendered turns: 1 on the trained role's text and its end."""

        def of_turn(turn: Column) -> Column:
            flag = when(turn.role == self.trained_role, "1").otherwise("0")
            header = length(self._header(turn))
            body = length(self._body(turn))
            return concat(
                repeat(lit("0"), header),
                repeat(flag, body),
                lit("0" * len(self.separator)),
            )

        return _concat_turns(turns, of_turn)

    def _header(self, turn: Column) -> Column:
        return concat(
            lit(self.turn_start), self._defused(turn.role), lit(self.role_end)
        )

    def _body(self, turn: Column) -> Column:
        return concat(self._defused(turn.text), lit(self.turn_end))

    def _defused(self, text: Column) -> Column:
        """Put a space into any turn marker that a text quotes, so that it cannot forge a turn."""
        for marker in (self.turn_start, self.turn_end):
            if len(marker) > 1:
                text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


CHATML = ChatTemplate()


def collect_turns(turn_rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation from rows of ``turn``, ``role`` and ``text``: its ``key`` and its ``turns``.

    Rows without a key belong to no conversation. Repeated rows count once, equal turn numbers are
    ordered by role and text, and turns without a number come last. A conversation is one training
    example, so like a document it has to fit into a row.
    """
    entry = struct(col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    in_order = sort_array(collect_set(entry))
    turns = transform(in_order, lambda turn: turn.dropFields("unnumbered", "turn"))
    return turn_rows.filter(col(key).isNotNull()).groupBy(key).agg(turns.alias("turns"))


def format_preferences(pairs: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Render rows whose ``chosen`` and ``rejected`` are arrays of ``role`` and ``text``. Nothing is shuffled.

    Adds ``n_prompt_turns``, ``prompt``, ``chosen_completion``, ``chosen_mask``, ``rejected_completion``,
    ``rejected_mask`` and ``usable``, which says that both completions have something to train on.

    A null conversation has no turns, a null text is empty and a null role is ``unknown``. If one
    conversation begins with all of the other, that one's completion is empty and the pair is not
    usable. Texts are never cut, and every row gives one row.
    """
    sides = {side: unused_column_name(pairs, side) for side in ("chosen", "rejected")}
    chosen, rejected = map(col, sides.values())
    agrees = zip_with(chosen, rejected, lambda one, other: one.eqNullSafe(other))
    shared = col("n_prompt_turns")

    rendered = {"prompt": template.render(F.slice(chosen, 1, shared))}
    for side, turns in sides.items():
        rest = F.slice(turns, shared + 1, size(turns))
        rendered |= {
            f"{side}_completion": template.render(rest),
            f"{side}_mask": template.mask(rest),
        }
    return (
        pairs.withColumns(
            {turns: _fill_null_turns(col(side)) for side, turns in sides.items()}
        )
        .withColumn(
            "n_prompt_turns",
            (array_position(array_append(agrees, False), False) - 1).cast("int"),
        )
        .withColumns(rendered)
        .withColumn(
            "usable",
            col("chosen_mask").contains("1") & col("rejected_mask").contains("1"),
        )
        .drop(*sides.values())
    )


def _fill_null_turns(turns: Column) -> Column:
    def filled(turn: Column) -> Column:
        role = coalesce(turn.role, lit(UNKNOWN_ROLE))
        text = coalesce(turn.text, lit(""))
        return struct(role.alias("role"), text.alias("text"))

    return coalesce(transform(turns, filled), array())


def _concat_turns(turns: Column, text_of: Callable[[Column], Column]) -> Column:
    return array_join(transform(turns, text_of), "")
