"""Commit hashes, digests, and deterministic ids and pseudo-random values derived from a row's key.

Because the values are deterministic, a retried task produces the same output as its first attempt.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMIT_HASH_LENGTH = 40
COMMIT_HASH_PATTERN = "[0-9a-f]{40}"


def is_commit_hash(text: Column) -> Column:
    """Return whether ``text`` is exactly 40 lowercase hex digits. A trailing newline is rejected."""
    return text.rlike(rf"\A{COMMIT_HASH_PATTERN}\z")


def stable_uuid(namespace: str, name: Column) -> Column:
    """Return a name-based (version 3) UUID. The same namespace and name always produce the same id."""
    digest = F.md5(F.concat(F.lit(f"{namespace}:"), name))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def stable_seed(*key_cols: Column) -> Column:
    """Hash ``key_cols`` to a deterministic double that is uniformly distributed over [-1, 1)."""
    return F.shiftright(F.xxhash64(*key_cols), 11) / float(2**52)


def pack_digest(digest: Column) -> Column:
    """Losslessly encode any string as binary. Lowercase hex is packed to half its size."""
    raw_bytes = F.unhex(digest)
    is_hex = F.lower(F.hex(raw_bytes)) == digest
    return F.when(is_hex, F.concat(F.lit(b"x"), raw_bytes)).otherwise(
        F.concat(F.lit(b"t"), digest.cast("binary"))
    )


def unpack_digest(packed: Column) -> Column:
    """Decode the output of :func:`pack_digest` back to the original string."""
    payload = F.substr(packed, F.lit(2))
    return F.when(
        F.substring(packed, 1, 1) == F.lit(b"x"), F.lower(F.hex(payload))
    ).otherwise(payload.cast("string"))
