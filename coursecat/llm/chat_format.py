"""Conversations as one training text each, in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Break up ``<|`` so that a text can never hold a control string; ``unescaped`` undoes it."""
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("<\\\\"), F.lit("<\\"))


def format_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Return one row per conversation: its id, ``segments`` and ``formatted``.

    Turns are sorted by number, then role and text. A message opens with its role;
    adjacent turns of one role share a message, with a mark between them. NULL
    roles and texts count as empty, and repeated rows as turns of their own.
    ``segments`` (array<struct<text, loss>>) is ``formatted`` in pieces; training
    learns those with ``loss``, the texts of the ``learned`` roles.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col(id_col)).agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    turns, count = F.col("_turns"), F.size("_turns")

    def pieces(one: Column, k: Column) -> Column:
        joins = (k > 0) & F.get(turns, k - 1)["role"].eqNullSafe(one["role"])
        goes_on = (k < count - 1) & F.get(turns, k + 1)["role"].eqNullSafe(one["role"])
        role = F.replace(escaped(one["role"]), F.lit("\n"), F.lit("<\\n"))
        opening = F.when(joins, F.lit(NEXT)).otherwise(F.concat(F.lit(START), role, F.lit("\n")))
        closing = F.when(goes_on, F.lit("")).otherwise(F.lit(END + "\n"))
        return F.array(F.struct(opening.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(one["text"]).alias("text"), one["role"].isin(*learned).alias("loss")),
                       F.struct(closing.alias("text"), F.lit(False).alias("loss")))

    return (grouped.select(id_col, F.flatten(F.transform(turns, pieces)).alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation again: array<struct<role, text>>."""
    messages = F.split(formatted, r"<\|im_end\|>\n")

    def turns(message: Column) -> Column:
        head = F.substring_index(message, "\n", 1)
        role = unescaped(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit("<\\n"), F.lit("\n")))
        body = F.substr(message, F.char_length(head) + 2)
        return F.transform(F.split(body, r"<\|im_next\|>"),
                           lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(F.slice(messages, F.lit(1), F.size(messages) - 1), turns))


def learned_text(segments: Column) -> Column:
    """Everything that training learns, unescaped, with nothing between."""
    parts = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(parts, lambda s: unescaped(s["text"])), "")
