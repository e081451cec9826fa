"""Fingerprints of texts that don't depend on the order of paragraphs.

A paragraph is hashed to a wide vector, and a text's fingerprint is the sum
of its paragraphs' vectors, each lane modulo a power of two.  So texts with
the same paragraphs in any order have equal fingerprints, and a paragraph
is added to or taken from a text by adding or subtracting its fingerprint.

A vector has two parts.  The first 16 lanes of 32 bits are spread evenly
and tell texts apart.  The other 64 lanes of 16 bits sum a plus or minus
one per sentence; how close two such sums lie estimates how many sentences
the texts share.

A NULL text counts as empty: one paragraph without sentences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IDENTITY_LANES, IDENTITY_BITS = 16, 32
LIKENESS_LANES, LIKENESS_BITS = 64, 16
#: A sentence ends after its mark and a blank; the blank stays with it.
SENTENCE_BREAK = r"(?<=[.!?…] )"


def _wrapped(value: Column, bits: int) -> Column:
    return F.pmod(value, F.lit(2**bits).cast("long"))


def fingerprint(text: Column) -> Column:
    """The lanes of a text's fingerprint as an array of 80 longs."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    zero = F.lit(0).cast("long")

    def identity(hashes: Column) -> Column:
        def lane(j: Column) -> Column:
            low = F.lit(2**IDENTITY_BITS - 1)
            return F.aggregate(hashes, zero, lambda sum_, h: sum_ + F.xxhash64(j, h["a"], h["b"]).bitwiseAND(low))

        return F.transform(F.sequence(F.lit(1), F.lit(IDENTITY_LANES)), lambda j: _wrapped(lane(j), IDENTITY_BITS))

    def likeness(hashes: Column) -> Column:
        def lane(i: int) -> Column:
            ones = F.aggregate(hashes, zero, lambda sum_, h: sum_ + h.bitwiseAND(F.shiftleft(F.lit(1).cast("long"), i)).cast("boolean").cast("long"))
            return _wrapped(2 * ones - F.size(hashes), LIKENESS_BITS)

        return F.array(*[lane(i) for i in range(LIKENESS_LANES)])

    pairs = F.transform(paragraphs, lambda p: F.struct(F.xxhash64(p).alias("a"), F.xxhash64(F.lit(1), p).alias("b")))
    sentences = F.filter(F.flatten(F.transform(paragraphs, lambda p: F.split(p, SENTENCE_BREAK))), lambda s: s != "")
    hashed = F.transform(sentences, lambda s: F.xxhash64(s))
    return F.concat(F.transform(F.array(pairs), identity)[0], F.transform(F.array(hashed), likeness)[0])


def _lane_bits(i: Column) -> Column:
    return F.when(i < IDENTITY_LANES, F.lit(2**IDENTITY_BITS)).otherwise(F.lit(2**LIKENESS_BITS)).cast("long")


def with_paragraphs(lanes: Column, more: Column) -> Column:
    """The fingerprint of a text after the paragraphs of fingerprint ``more`` were added."""
    return F.transform(F.arrays_zip(lanes.alias("a"), more.alias("b")), lambda x, i: F.pmod(x["a"] + x["b"], _lane_bits(i)))


def without_paragraphs(lanes: Column, less: Column) -> Column:
    """The fingerprint of a text after the paragraphs of fingerprint ``less`` were taken out."""
    return F.transform(F.arrays_zip(lanes.alias("a"), less.alias("b")), lambda x, i: F.pmod(x["a"] - x["b"], _lane_bits(i)))


def as_text(lanes: Column) -> Column:
    """A fingerprint in lowercase hex."""
    width = F.when
    return F.array_join(
        F.transform(
            lanes,
            lambda v, i: F.lpad(
                F.lower(F.hex(v)), width(i < IDENTITY_LANES, IDENTITY_BITS // 4).otherwise(LIKENESS_BITS // 4), F.lit("0")
            ),
        ),
        "",
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of sentences that two texts have in common, 0 to 1 (1 for equal fingerprints)."""
    half = 2 ** (LIKENESS_BITS - 1)

    def signed(v: Column) -> Column:
        return F.when(v < half, v).otherwise(v - 2 * half).cast("double")

    start = F.struct(F.lit(0.0).alias("ab"), F.lit(0.0).alias("aa"))
    lanes = F.arrays_zip(F.slice(a, IDENTITY_LANES + 1, LIKENESS_LANES).alias("a"), F.slice(b, IDENTITY_LANES + 1, LIKENESS_LANES).alias("b"))
    shared = F.aggregate(
        F.transform(lanes, lambda x: F.struct(signed(x["a"]).alias("a"), signed(x["b"]).alias("b"))),
        start,
        lambda s, x: F.struct((s["ab"] + 2 * x["a"] * x["b"]).alias("ab"), (s["aa"] + x["a"] * x["a"] + x["b"] * x["b"]).alias("aa")),
        lambda s: F.when(s["aa"] > 0, s["ab"] / s["aa"]).otherwise(F.lit(0.0)),
    )
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.greatest(shared, F.lit(0.0)), F.lit(1.0)))
