"""Feature hashing and deterministic random numbers derived from row data and a seed.

``rand(seed)`` depends on the order and partitioning of its input, so a task retried after an
executor failure could produce different values. Hashing the row instead makes every sample
reproducible.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    expr,
    lit,
    md5,
    pmod,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42


def md5_bucket(text: Column, num_buckets: int) -> Column:
    """Return the MD5 digest of the UTF-8 text, as an unsigned 128-bit int, modulo ``num_buckets``.

    Unlike Spark's built-in hashes, this can be reproduced by an ad server in any language.
    """
    if not 0 < num_buckets < 2**31:
        raise ValueError(
            f"buckets must be a positive 32-bit integer, not {num_buckets}"
        )
    carry = 2**64 % num_buckets

    def reduce_half(position: int) -> Column:
        """Reduce 16 hex digits modulo ``num_buckets``, correcting negative longs by 2**64."""
        signed = conv(substring(md5(text), position, 16), 16, -10).cast("long")
        return pmod(signed + shiftright(signed, 63).bitwiseAND(carry), num_buckets)

    return ((reduce_half(1) * carry + reduce_half(17)) % num_buckets).cast("int")


def hash_columns(columns: Iterable[str], salt: int = 0) -> Column:
    """Return a 64-bit hash of the given columns, independent of column order.

    Spark's hash skips nulls, so each value is followed by a null indicator. Otherwise
    ``(null, 'a')`` and ``('a', null)`` would always collide.
    """
    hash_args = [
        str(salt),
        *(f"`{name}`, `{name}` IS NULL" for name in sorted(columns)),
    ]
    return expr(f"xxhash64({', '.join(hash_args)})")


def uniform(seed: int, namespace: str, *keys: Column | str, bits: int = 53) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1). Different namespaces give independent values."""
    hashed = xxhash64(lit(f"{namespace}/{seed}"), *keys)
    return shiftrightunsigned(hashed, 64 - bits) / float(1 << bits)


def uniform_float(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return :func:`uniform` as a float, limited to 24 bits so that it never rounds up to 1."""
    return uniform(seed, namespace, *keys, bits=24).cast("float")
