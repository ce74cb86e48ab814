"""The visitor bitmap hash.

A visitor's bit offset folds the decimal text of the user id left to right:
``h = (h * 10 + code point of c) mod 2**29``, starting from 0 (a leading ``-``
contributes its code point, 45).  Different ids may share an offset, so a
bitmap count can only undercount.

The fold has a closed form used here so the hash stays inside generated code:
a digit ``d`` contributes ``d + 48``, hence for the ``L`` digits of ``|id|``

    h = |id| + 48 * (10**L - 1) / 9 + (45 * 10**L if id < 0) (mod 2**29)

whose last two terms depend on ``L`` and the sign alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The bitmap has 2**29 bits (64 MiB).
BITMAP_BITS = 29


def visitor_offset(user_id: Column | str) -> Column:
    """Bit offset of a user id in the visitor bitmap, as ``bigint``."""
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    mask = (1 << BITMAP_BITS) - 1
    by_length = F.get(F.array(*[F.lit(48 * (10 ** n - 1) // 9 & mask) for n in range(20)]), F.length(uid.cast("string")))
    signed = F.get(F.array(*[F.lit(48 * (10 ** n - 1) // 9 + 45 * 10 ** n & mask) for n in range(20)]), F.length(uid.cast("string")) - 1)
    # The low bits of -id, without negating the smallest bigint.
    negated = F.bitwise_not(uid).bitwiseAND(F.lit(mask)) + 1
    return F.when(uid < 0, negated + signed).otherwise(uid.bitwiseAND(F.lit(mask)) + by_length).bitwiseAND(F.lit(mask)).cast("bigint")
