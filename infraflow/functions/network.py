"""IPv4 CIDR blocks as column expressions: parsing, masking and dotted output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CIDR_RE = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})/([0-9]{1,2})\z"
_FULL = 0xFFFFFFFF


def parse_cidr(text: Column) -> Column:
    """``struct(base long, prefix int)`` of a valid block, with host bits cleared; NULL when invalid."""
    octets = [F.regexp_extract(text, CIDR_RE, i).try_cast("int") for i in range(1, 5)]
    prefix = F.regexp_extract(text, CIDR_RE, 5).try_cast("int")
    ok = text.rlike(CIDR_RE) & F.greatest(*[o > 255 for o in octets]).eqNullSafe(False) & (prefix <= 32)
    addr = (F.shiftleft(octets[0].cast("long"), 24) + F.shiftleft(octets[1].cast("long"), 16)
            + F.shiftleft(octets[2].cast("long"), 8) + octets[3].cast("long"))
    base = addr.bitwiseAND(mask(prefix))
    return F.when(ok, F.struct(base.alias("base"), prefix.alias("prefix")))


def block_size(prefix: Column) -> Column:
    """Number of addresses in a block of the given prefix length (exact: powers of two up to 2^32)."""
    return F.pow(F.lit(2.0), F.lit(32) - prefix).cast("long")


def mask(prefix: Column) -> Column:
    """Network mask of a prefix length as a long (``/0`` is all zeros)."""
    return F.lit(_FULL).cast("long") - (block_size(prefix) - 1)


def dotted(addr: Column) -> Column:
    """A 32-bit address as dotted decimal text."""
    return F.concat_ws(".", *[F.shiftright(addr, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)])
