"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed. Of each ``WINDOW`` consecutive hashes the
smallest is selected, the rightmost one if several are equal, and kept with its
position. Two texts that share any run of ``GRAM + WINDOW - 1`` words therefore
share a selected hash, and the positions say where.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.llm.expressions import bind, words

GRAM, WINDOW = 4, 9
_LAST = (1 << 31) - 1


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The selected hashes of a text, in order.

    Each entry is one integer: 32 bits of hash, then 31 bits that fall as the
    position rises, so the smallest entry of a window is the smallest hash and,
    among equals, the rightmost. A text of fewer words than a gram is hashed
    whole; a null text or one without words has no entries.
    """
    def grams(ws: Column) -> Column:
        keys = F.transform(ws, lambda w, i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(
            w, *[F.get(ws, i + n) for n in range(1, gram)]), 32), 31).bitwiseOR(F.lit(_LAST) - i))
        return F.slice(keys, 1, F.greatest(F.size(ws) - (gram - 1), F.least(F.size(ws), F.lit(1))))

    def select(keys: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(keys) - (window - 1), F.lit(1)))
        least = F.transform(starts, lambda s: F.array_min(F.slice(keys, s, window)))
        return F.when(F.size(keys) == 0, F.slice(keys, 1, 0)).otherwise(F.array_distinct(least))

    return bind(words(text), lambda ws: bind(grams(ws), select))


def hashes(selected: Column) -> Column:
    """The hashes of a fingerprint without their positions."""
    return F.transform(selected, lambda key: F.shiftright(key, 31))


def positions(selected: Column) -> Column:
    """The word positions, from 0, at which the selected grams start."""
    return F.transform(selected, lambda key: F.lit(_LAST) - key.bitwiseAND(F.lit(_LAST)))


def fingerprint_string(selected: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits an entry, empty if there is none."""
    return F.lower(F.array_join(F.transform(selected, lambda key: F.lpad(F.hex(key), 16, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct hashes that two fingerprints have in common; 1 if both are empty."""
    def share(a: Column, b: Column) -> Column:
        both = F.size(F.array_intersect(a, b))
        return F.coalesce(F.try_divide(both, F.size(a) + F.size(b) - both), F.lit(1.0))

    return bind(F.array_distinct(hashes(one)), lambda a: bind(
        F.array_distinct(hashes(other)), lambda b: bind(F.struct(a.alias("a"), b.alias("b")),
                                                        lambda x: share(x["a"], x["b"]))))
