"""Format preference pairs for training: one shared prompt, two masked completions.

The chosen and the rejected conversation begin alike. Their longest common run
of turns is rendered once as the prompt; what follows is rendered for each as
a completion cut into segments, and only what the assistant says is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns at the start that are equal in role and text; NULLs equal each other."""
    equal = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(equal, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(equal)).cast("int")


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def _content(turn: Column) -> Column:
    """The turn's text; turn marks inside it are broken up so that they can't end a turn."""
    return F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))


def _segments(turns: Column) -> Column:
    """Two segments for each turn: its opening, and its text with the end mark, trained on for the assistant."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_opening(t).alias("text"), F.lit(False).alias("train")),
                F.struct(
                    F.concat(_content(t), F.lit(TURN_END + "\n")).alias("text"),
                    F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("train"),
                ),
            ),
        )
    )


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``conv_id``, ``prompt``, ``chosen``, ``rejected`` and ``n_common`` for every row of ``pairs``.

    ``pairs`` holds ``conv_id`` and two arrays of ``(role, text)`` turns, ``chosen``
    and ``rejected``; a NULL array counts as empty. Completions are arrays of
    ``(text, train)`` segments whose texts joined give the rendered turns. Equal
    conversations have empty completions; a NULL role is rendered as user.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.select("conv_id", F.coalesce("chosen", empty).alias("c"), F.coalesce("rejected", empty).alias("r"))
    cut = sides.withColumn("n_common", common_turns(F.col("c"), F.col("r")))
    rest = lambda side: _segments(F.slice(side, F.col("n_common") + 1, F.size(side)))
    prompt = F.array_join(F.transform(F.slice("c", 1, F.col("n_common")), lambda t: F.concat(_opening(t), _content(t), F.lit(TURN_END + "\n"))), "")
    return cut.select("conv_id", prompt.alias("prompt"), rest("c").alias("chosen"), rest("r").alias("rejected"), "n_common")
