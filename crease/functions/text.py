"""Name folding and text keys as Column expressions.

Names arrive with varying case, accents and spacing ("José  Arden ", "jose arden").
Every job that groups or joins on a name uses :func:`fold`, so that such spellings
compare equal the way the source database's accent- and case-insensitive collation
compared them.  Spark has no Unicode normalisation function, so values with characters
beyond ASCII are taken apart in Arrow batches by Python's ``unicodedata``; all others
reach Python as nulls.  A table of all decompositions in the expression itself would be
repeated for every name column in every plan that the driver keeps.
"""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Ship this module's functions to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def without_marks(value: str) -> str:
    """NFKD decomposition with combining marks removed."""
    return "".join(ch for ch in unicodedata.normalize("NFKD", value) if not unicodedata.combining(ch))


def fold_text(value: str | None) -> str | None:
    """Python reference of :func:`fold`: NFKD, marks removed, lower-cased, spaces collapsed."""
    if value is None:
        return None
    folded = " ".join(without_marks(value).lower().split())
    return folded or None


# Java regex white space with Unicode semantics, as Python's str.split() sees it.
_WS_RUN = r"(?U)\s+"


def collapse_spaces(col: Column) -> Column:
    """Trim and collapse every run of white space to one space."""
    return F.trim(F.regexp_replace(col, _WS_RUN, " "))


@F.arrow_udf(StringType())
def _without_marks(values: pa.Array) -> pa.Array:
    if values.null_count == len(values):
        return values
    # A batch names the same few players again and again.
    found = values.dictionary_encode()
    bare = pa.array([without_marks(v) for v in found.dictionary.to_pylist()], pa.string())
    return bare.take(found.indices)


def decompose(col: Column) -> Column:
    """NFKD decomposition with combining marks removed (case and spacing kept)."""
    plain = col.rlike(r"^[\x00-\x7F]*$")
    return F.when(plain, col).otherwise(_without_marks(F.when(~plain, col)))


def fold(col: Column | str) -> Column:
    """Folded name key: NFKD, combining marks removed, lower-cased, spaces collapsed, trimmed.

    An empty result is NULL, so that blank names never form a group of their own.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(collapse_spaces(F.lower(decompose(c))), F.lit(""))


@F.arrow_udf(ArrayType(StringType()))
def _each_without_marks(lists: pa.Array) -> pa.Array:
    return pa.array([None if names is None else [without_marks(n) for n in names] for names in lists.to_pylist()], pa.list_(pa.string()))


def fold_each(names: Column) -> Column:
    """:func:`fold` of every element of an array that has no null elements."""
    plain = F.array_join(names, "").rlike(r"^[\x00-\x7F]*$")
    bare = F.when(plain, names).otherwise(_each_without_marks(F.when(~plain, names)))
    return F.transform(bare, lambda name: F.nullif(collapse_spaces(F.lower(name)), F.lit("")))


def lower_spaces(col: Column | str) -> Column:
    """Lower-cased, space-collapsed, trimmed text (accents kept); empty gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(collapse_spaces(F.lower(c)), F.lit(""))


def blank_to_null(col: Column | str) -> Column:
    """Trimmed string, with the empty string read as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c), F.lit(""))


# Consonant classes of the phonetic key: each group of letters shares one digit.
SOUND_CODES = {
    "bfpv": "1",
    "cgjkqsxz": "2",
    "dt": "3",
    "l": "4",
    "mn": "5",
    "r": "6",
}


def sound_key(col: Column | str) -> Column:
    """Untruncated phonetic key of a folded name.

    Over the letters a to z only: keep the first letter, code the other consonants by
    :data:`SOUND_CODES` and drop every other letter, collapse runs of one digit, drop a
    leading digit equal to the first letter's own code, and pad with zeros to four
    characters.  Unlike the classic four-character code it is never cut, so
    "australia" and "austria" stay apart.
    """
    c = F.col(col) if isinstance(col, str) else col
    letters = F.regexp_replace(F.lower(c), "[^a-z]", "")
    src = "".join(SOUND_CODES)
    dst = "".join(d * len(g) for g, d in SOUND_CODES.items())
    coded = F.translate(letters, src, dst)
    # Letters without a code are dropped before runs of one digit are collapsed.
    digits = F.regexp_replace(F.substring(coded, 2, 1 << 30), "[a-z]", "")
    digits = F.regexp_replace(digits, r"(\d)\1+", "$1")
    first = F.substring(letters, 1, 1)
    first_code = F.translate(first, src, dst)
    digits = F.when(
        F.substring(digits, 1, 1) == first_code, F.substring(digits, 2, 1 << 30)
    ).otherwise(digits)
    key = F.concat(F.upper(first), digits)
    # rpad would also cut longer keys, so it is applied only to short ones.
    padded = F.when(F.length(key) < 4, F.rpad(key, 4, "0")).otherwise(key)
    return F.when(F.length(letters) == 0, F.lit(None).cast("string")).otherwise(padded)
