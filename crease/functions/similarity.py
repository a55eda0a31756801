"""Matching-block similarity of two names, and the blocking keys that find candidates.

The score is ``2M / (len(a) + len(b))`` where M counts the characters of the
matching blocks: take the longest common substring (earliest in ``a``, then in
``b``), then recurse on the text left of it and right of it (Ratcliff and
Obershelp).  It is not symmetric, so ``a`` is always the old name.

Scoring every old name against every new name is quadratic.  Instead, a score of
at least ``t`` bounds the number of single-character insertions and deletions
between the names by ``k = floor(2 * len(a) * (1 - t) / t)``.  Cutting ``a`` into
``k + 1`` pieces, at least one piece survives intact in ``b`` (pigeonhole, as in
Pass-Join, Li et al., PVLDB 2011).  The lengths of both names also bound how far it can
have moved.  Equi-joining those pieces, by their number and the length of ``a``, with
the parts of ``b`` that lie where such a piece can be therefore yields every
qualifying pair, and only those candidates are scored.

A piece is a few characters, which a fixed share of all names has, so the candidates grow
with the square of the names.  Where few edits are allowed, which is so for most names of
people, the names therefore meet in what both have in common: ``a`` without the characters
that ``b`` may lack equals ``b`` without those that ``a`` may lack (as in the deletion
neighbourhoods of Bocek et al., 2007).  Only names that are really close share that.
"""

from __future__ import annotations

import difflib
import sys
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Names meet in their common characters if they may differ by so many edits, with so many
# characters deleted from either; others meet in pieces.
FEW_EDITS = 4
MOST_DELETED = 3

# Ship this module's functions to Python workers by value, so executors need only
# pandas and the standard library, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def block_ratio(a: str, b: str) -> float:
    """The matching-block ratio of ``a`` against ``b`` (no junk heuristic)."""
    if not a and not b:
        return 1.0
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


@pandas_udf(DoubleType())
def block_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """Arrow-batched scoring of candidate pairs; the only Python step of name matching."""
    return pd.Series([block_ratio(x, y) if x is not None and y is not None else None for x, y in zip(a, b)])


def _threshold(t: float) -> Fraction:
    frac = Fraction(str(t)).limit_denominator(1_000_000)
    if frac <= Fraction(2, 3):
        raise ValueError("segment blocking needs a threshold above 2/3")
    return frac


def max_edits(length: Column, t: float) -> Column:
    """Upper bound on insertions and deletions between names scoring at least ``t``."""
    frac = _threshold(t)
    p, q = frac.numerator, frac.denominator
    # floor(2 * L * (1 - p/q) / (p/q)) = floor(2 * L * (q - p) / p), in integers.
    return F.floor(length.cast("long") * 2 * (q - p) / p).cast("int")


def max_edits_between(length_a: Column, length_b: Column, t: float) -> Column:
    """The same bound where both lengths are known."""
    frac = _threshold(t)
    return F.floor((length_a + length_b).cast("long") * (frac.denominator - frac.numerator) / frac.denominator).cast("int")


def _common_length(length_a: Column, length_b: Column, t: float) -> Column:
    """How many characters, in the same order, names of these lengths have in common at least."""
    return F.ceil((length_a + length_b - max_edits_between(length_a, length_b, t)) / 2).cast("int")


def meet_in_common(length_a: Column, length_b: Column, t: float) -> Column:
    """Whether names of these lengths meet in :func:`common_texts`; the others meet in pieces."""
    deleted = F.greatest(length_a, length_b) - _common_length(length_a, length_b, t)
    return (max_edits_between(length_a, length_b, t) <= FEW_EDITS) & (deleted <= MOST_DELETED)


def _similar_lengths(n: Column, t: float) -> Column:
    """All lengths L with |n - L| <= (1 - t) * (n + L)."""
    frac = _threshold(t)
    p, q = frac.numerator, frac.denominator
    shortest, longest = F.ceil(n.cast("long") * p / (2 * q - p)), F.floor(n.cast("long") * (2 * q - p) / p)
    return F.sequence(shortest.cast("int"), longest.cast("int"))


def common_texts(names: DataFrame, name: str, own: str, other: str, t: float) -> DataFrame:
    """What every name can have in common with a similar one, for each length of that one.

    The columns ``own`` and ``other`` take the two lengths, ``common`` the name without as
    many characters as the other may lack, in every way to delete them.
    """
    sized = names.select(name, F.length(name).alias(own), F.explode(_similar_lengths(F.length(name), t)).alias(other))
    lengths = F.col(own), F.col(other)
    rows = sized.where(meet_in_common(*lengths, t)).select(
        name, own, other, F.col(name).alias("common"), (F.col(own) - _common_length(*lengths, t)).alias("surplus"), F.lit(0).alias("at")
    )
    for _ in range(MOST_DELETED):
        # Characters are deleted from left to right, so that each choice of them comes once.
        places = F.when(F.col("surplus") > 0, F.sequence("at", F.length("common") - F.col("surplus"))).otherwise(F.array(F.lit(-1)))
        rows = rows.select(name, own, other, "common", "surplus", F.explode(places).alias("at"))
        shorter = F.concat(F.substring("common", 1, F.col("at")), F.substring("common", F.col("at") + 2, F.length("common")))
        rows = rows.select(
            name, own, other, F.when(F.col("at") >= 0, shorter).otherwise(F.col("common")).alias("common"), (F.col("surplus") - 1).alias("surplus"), "at"
        )
    return rows.select(name, own, other, "common")


def _piece_start(length: Column, part: Column, t: float) -> Column:
    """Where piece ``part`` of a name of this length starts; all pieces are nearly equal."""
    return F.floor(part * length / (max_edits(length, t) + 1)).cast("int")


def name_pieces(names: DataFrame, name: str, t: float) -> DataFrame:
    """The ``k + 1`` pieces of every name: ``old_length``, ``part`` and ``piece``."""
    length = F.length(name).alias("old_length")
    cut = names.select(name, length, F.explode(F.sequence(F.lit(0), max_edits(F.length(name), t))).alias("part"))
    start, end = (_piece_start(F.col("old_length"), F.col("part") + k, t) for k in (0, 1))
    return cut.select(name, "old_length", "part", F.substring(name, start + 1, end - start).alias("piece"))


def piece_places(names: DataFrame, name: str, t: float) -> DataFrame:
    """The parts of every name that can be a piece of a similar one, in the columns of :func:`name_pieces`."""
    n, old = F.length(name), F.col("old_length")
    sized = names.select(name, F.explode(_similar_lengths(n, t)).alias("old_length"))
    cut = sized.select(name, "old_length", F.explode(F.sequence(F.lit(0), max_edits(old, t))).alias("part"))
    start, end = (_piece_start(old, F.col("part") + k, t) for k in (0, 1))
    # A piece that moved by s leaves n - L - s for what follows it; both are edits.
    edits = max_edits_between(old, n, t)
    least, most = F.ceil((n - old - edits) / 2).cast("int"), F.floor((n - old + edits) / 2).cast("int")
    placed = cut.select(
        name, "old_length", "part", (end - start).alias("size"),
        F.greatest(F.lit(0), start + least).alias("first"), F.least(n - (end - start), start + most).alias("last"),
    ).where("first <= last")
    placed = placed.select(name, "old_length", "part", "size", F.explode(F.sequence("first", "last")).alias("at"))
    return placed.select(name, "old_length", "part", F.substring(name, F.col("at") + 1, F.col("size")).alias("piece"))
