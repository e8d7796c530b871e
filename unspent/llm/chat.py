"""Chat formatting by prefix-target expansion.

Each assistant turn becomes a separate training example: all earlier turns are its context, and only
the reply is trainable. A turn is rendered as ``<s>[ROLE]role[/ROLE]text</s>``.

Control strings inside a role or text are escaped by inserting a backslash after their first
character, even if backslashes are already there. This is reversible and changes no other text.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unspent.llm.tasks import null_to_empty
from unspent.operators.lookup import broadcast_if_small

TURN_START = "<s>[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "</s>"

# The template's own markers, and the instruction markers that tokenizers commonly reserve.
CONTROL_STRINGS = ("<s>", "</s>", "[ROLE]", "[/ROLE]", "[INST]", "[/INST]")

_SALTED_KEY_COLUMNS = ("conv_id", "share", "shares")


def _control_pattern(suffix: str) -> str:
    """Build a regex matching a control string's first character (group 1), then ``suffix``."""
    alternatives = (
        rf"{re.escape(text[0])}\\*+{re.escape(text[1:])}" for text in CONTROL_STRINGS
    )
    return rf"(?=[<\[])(?={'|'.join(alternatives)})(.){suffix}"


def escape(text: Column) -> Column:
    """Escape all control strings in a text column."""
    return F.regexp_replace(text, _control_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Restore text that was escaped by :func:`escape`."""
    return F.regexp_replace(text, _control_pattern(r"\\"), "$1")


def expand_examples(
    turns_df: DataFrame, *, keep_unanswered: bool = False, bytes_per_task: int = 1 << 28
) -> DataFrame:
    """Build one training example per assistant turn.

    Null roles and texts are treated as empty. Turns are ordered by ``turn``, nulls last, with ties
    broken by role and text. Duplicate rows are kept as separate turns, and rows with a null
    ``conv_id`` form one conversation. Each example includes all earlier turns, so a whole
    conversation must fit in one row.

    Args:
        turns_df: Turns with columns ``conv_id``, ``turn``, ``role`` and ``text``.
        keep_unanswered: If a conversation does not end with an assistant reply, emit a final
            example with an empty loss mask, so that every turn appears in the output.
        bytes_per_task: Approximate output size per task. Output grows quadratically with
            conversation length, so long conversations are salted across several tasks.

    Returns:
        A DataFrame partitioned by ``conv_id``, ``share`` (the salt) and ``shares`` (the number of
        salt buckets). It also has ``n_turns``, the example's turn count; ``is_last``, whether it
        covers the whole conversation; ``text``; and the loss mask as the zero-based, half-open
        code point range from ``loss_start`` to ``loss_end``.
    """
    prepared_df = turns_df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    prepared_df = _salt_turns(prepared_df, bytes_per_task).withColumn(
        "body", escape(F.col("text"))
    )
    rendered = F.concat(
        F.lit(TURN_START),
        escape(F.col("role")),
        F.lit(ROLE_END),
        "body",
        F.lit(TURN_END),
    )
    cumulative_window = (
        Window.partitionBy(*_SALTED_KEY_COLUMNS)
        .orderBy(F.asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rendered_df = prepared_df.withColumn("rendered", rendered).select(
        *_SALTED_KEY_COLUMNS,
        "rendered",
        F.count("*").over(cumulative_window).alias("n_turns"),
        F.sum(F.length("rendered")).over(cumulative_window).alias("end"),
        F.when(F.col("role") == "assistant", F.length("body")).alias("reply_chars"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "rendered")))
    matches_salt = F.pmod(F.xxhash64("n_turns"), "shares") == F.col("share")
    transcripts_df = rendered_df.groupBy(*_SALTED_KEY_COLUMNS).agg(
        F.array_join(sorted_turns["rendered"], "").alias("transcript"),
        F.count("*").alias("all_turns"),
        F.collect_list(
            F.when(matches_salt, F.struct("n_turns", "end", "reply_chars"))
        ).alias("stops"),
    )

    is_last = F.col("n_turns") == F.col("all_turns")
    loss_end = F.col("end") - len(TURN_END)
    return (
        transcripts_df.select(
            *_SALTED_KEY_COLUMNS, "transcript", "all_turns", F.inline("stops")
        )
        .filter(F.col("reply_chars").isNotNull() | (is_last & F.lit(keep_unanswered)))
        .select(
            *_SALTED_KEY_COLUMNS,
            "n_turns",
            is_last.alias("is_last"),
            F.left("transcript", "end").alias("text"),
            (loss_end - F.coalesce("reply_chars", F.lit(0))).alias("loss_start"),
            loss_end.alias("loss_end"),
        )
    )


def _salt_turns(turns_df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Replicate each turn once per salt bucket (``share``). Most conversations need only one."""
    turn_bytes = F.octet_length("text") + len(TURN_START + ROLE_END + TURN_END)
    estimated_output_bytes = F.sum(turn_bytes) / 2 * F.count("*") / 2
    skewed_keys_df = broadcast_if_small(
        turns_df.groupBy(F.xxhash64("conv_id").alias("key"))
        .agg(F.ceil(estimated_output_bytes / bytes_per_task).alias("shares"))
        .filter("shares > 1")
    )
    return (
        turns_df.join(skewed_keys_df, F.xxhash64("conv_id") == F.col("key"), "left")
        .fillna(1, ["shares"])
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    )


def trainable_text() -> Column:
    """Return the unescaped assistant reply covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape(F.substr("text", start + 1, end - start))


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted transcript into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(
            F.substr(turn, F.lit(len(TURN_START) + 1)), re.escape(ROLE_END)
        )
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )
