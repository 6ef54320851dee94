"""Offline sentence encoder: signed feature hashing (Weinberger et al., 2009).

The text is lower-cased; tokens are the maximal runs of ``a-z`` and ``0-9``
(any other character, non-ASCII letters included, separates tokens). Each token
is hashed with MD5: the first eight hex digits, read as an unsigned number
modulo the dimension, pick the bucket, and the ninth hex digit picks the sign
(+1 for ``0``-``7``, else -1). Bucket sums are divided by their Euclidean norm;
a text with no tokens (or whose signs all cancel) stays the zero vector.

Everything is a built-in Spark expression (``md5``, higher-order array
functions), so encoding runs inside whole-stage code generation with no Python
worker and no shuffle. The vectors are lexical and not comparable with those of
a neural sentence model; a collection records which encoder filled it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.schemas import VECTOR_DIM

ENCODER_NAME = "md5-signed-hashing"


def _token_signs(text: Column, dim: int) -> Column:
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"([a-z0-9]+)"), 1)
    digests = F.transform(tokens, lambda t: F.md5(t))
    return F.transform(
        digests,
        lambda h: F.struct(
            F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint"), F.lit(dim))
            .cast("int")
            .alias("dimension"),
            F.when(F.substring(h, 9, 1) < F.lit("8"), F.lit(1)).otherwise(F.lit(-1)).alias("sign"),
        ),
    )


_ENTRIES_TYPE = "array<struct<dimension:int,value:double>>"


def hashed_entries(text: Column, dim: int = VECTOR_DIM) -> Column:
    """Non-zero entries of the normalised hashed vector, as
    ``array<struct<dimension: int, value: double>>`` ordered by dimension.

    Token signs are sorted by bucket and summed in one pass; the finishing
    step divides by the norm. Lambdas only refer to their own variables, so
    the tokenising and hashing run once per row.
    """
    signs = F.array_sort(_token_signs(text, dim))
    empty = F.array().cast(_ENTRIES_TYPE)

    def add(acc: Column, s: Column) -> Column:
        last = F.element_at(acc, -1)
        extend = F.concat(
            acc,
            F.array(F.struct(s["dimension"].alias("dimension"), s["sign"].cast("double").alias("value"))),
        )
        bump = F.concat(
            F.slice(acc, 1, F.size(acc) - 1),
            F.array(
                F.struct(
                    s["dimension"].alias("dimension"),
                    (last["value"] + s["sign"]).alias("value"),
                )
            ),
        )
        return F.when((F.size(acc) > 0) & (last["dimension"] == s["dimension"]), bump).otherwise(extend)

    def finish(acc: Column) -> Column:
        norm = F.sqrt(F.aggregate(acc, F.lit(0.0), lambda t, e: t + e["value"] * e["value"]))
        return F.transform(
            F.filter(acc, lambda e: e["value"] != F.lit(0.0)),
            lambda e: F.struct(e["dimension"].alias("dimension"), (e["value"] / norm).alias("value")),
        )

    return F.aggregate(signs, empty, add, finish)


def dense_vector(entries: Column, dim: int = VECTOR_DIM) -> Column:
    """Sparse ``(dimension, value)`` entries to a dense ``array<float>``.

    The one-element ``aggregate`` binds the entry map to a lambda variable,
    so it is built once per row and each of the ``dim`` slots does one lookup.
    """
    return F.aggregate(
        F.array(F.lit(0)),
        F.map_from_entries(entries),
        lambda acc, _: acc,
        lambda m: F.transform(
            F.sequence(F.lit(0), F.lit(dim - 1)),
            lambda i: F.coalesce(F.try_element_at(m, i), F.lit(0.0)),
        ),
    ).cast("array<float>")


def hashed_vector(text: Column, dim: int = VECTOR_DIM) -> Column:
    """The hashed embedding of ``text`` as a dense ``array<float>``."""
    return dense_vector(hashed_entries(text, dim), dim)
