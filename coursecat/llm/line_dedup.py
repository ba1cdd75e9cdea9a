"""Drop lines that many documents share, keeping one copy of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from coursecat.operators.pinning import pin

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_ID, _BODY, _TEXT, _POS, _LINE, _KEY1, _KEY2 = "_ld_id", "_ld_body", "_ld_text", "_ld_pos", "_ld_line", "_ld_k1", "_ld_k2"
_KEEP, _DOCS, _DROP = "_ld_keep", "_ld_docs", "_ld_drop"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone; pure ASCII text takes the much faster built-in path."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Return ``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared stripped of ASCII white space and with A-Z lower-cased;
    those shorter than ``min_chars`` code points always stay. A shared line stays
    in the document with the largest id that holds it, with all its repeats there.

    ``text_col`` gets the remaining lines in their order, and ``n_lines`` and
    ``n_dropped`` are added, replacing columns of those names. A NULL text counts
    as one empty line and becomes empty. Repeated rows of one document count as
    one document and are treated alike. Rows without an id do not count as
    documents and keep no shared line.

    Only 128-bit line hashes and positions are exploded and shuffled; each text
    moves once, to meet the positions that its document loses.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    lines = (docs.select(F.col(id_col).alias(_ID), F.xxhash64(body).alias(_BODY),
                         F.posexplode(F.split(body, "\n")).alias(_POS, _LINE))
             .withColumn(_LINE, F.btrim(_LINE, F.lit(WHITE)))
             .where(F.char_length(_LINE) >= min_chars)
             .withColumn(_LINE, ascii_lower(F.col(_LINE)))
             .select(_ID, _BODY, _POS, F.xxhash64(_LINE).alias(_KEY1),
                     F.xxhash64(F.lit(1), _LINE).alias(_KEY2)))
    # As a plain table, this side lets Spark split the rows of a line that very many documents hold.
    shared = pin(lines.select(_KEY1, _KEY2, _ID).distinct()
                 .groupBy(_KEY1, _KEY2).agg(F.count(_ID).alias(_DOCS), F.max(_ID).alias(_KEEP))
                 .where(F.col(_DOCS) >= min_docs).drop(_DOCS))
    lost = (lines.join(shared, [_KEY1, _KEY2]).where(~F.col(_ID).eqNullSafe(F.col(_KEEP)))
            .groupBy(F.col(_ID).alias(_ID + "2"), F.col(_BODY).alias(_BODY + "2"))
            .agg(F.collect_set(_POS).alias(_DROP)))

    whole = docs.withColumn(_TEXT, body).withColumn(_BODY, F.xxhash64(_TEXT))
    joined = whole.join(lost, F.col(id_col).eqNullSafe(F.col(_ID + "2"))
                        & (F.col(_BODY) == F.col(_BODY + "2")), "left")
    count = F.size(F.split(_TEXT, "\n"))
    stay = F.array_except(F.sequence(F.lit(0), count - 1), F.col(_DROP))
    # The outer transform has a single element, the lines: it splits the text once, not once for every line.
    joined_lines = F.transform(F.array(F.split(_TEXT, "\n")),
                               lambda lines: F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    kept = F.when(F.col(_DROP).isNull(), F.col(_TEXT)).otherwise(F.get(joined_lines, 0))
    added = {"n_lines": count.cast("bigint"),
             "n_dropped": F.coalesce(F.size(_DROP), F.lit(0)).cast("bigint")}
    return joined.select(*[kept.alias(c) if c == text_col else F.col(c) for c in docs.columns if c not in added],
                         *[value.alias(name) for name, value in added.items()])
