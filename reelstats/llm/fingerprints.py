"""Document fingerprints that estimate how much two documents share.

A fingerprint keeps every five-word shingle hash that falls below a fixed
fraction of the hash range. Which hashes are kept does not depend on the
document's length, so a short document can be compared with a book, and the
fingerprint of several documents together is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import let, split_words, window_hashes

# One hash in 2 ** SCALE is kept.
SCALE = 3


def _below(fingerprint: str | Column, scale: int) -> Column:
    """The hashes below the fraction, which every text that holds them keeps."""
    return F.filter(fingerprint, lambda h: F.shiftrightunsigned(h, 64 - scale) == 0)


def sketch(text: str | Column, scale: int = SCALE) -> Column:
    """The kept hashes of a text, sorted and distinct.

    A text with one to four words is one shingle. Where no hash falls below the
    fraction the smallest one is kept, so only texts without words (null
    included) have an empty fingerprint.
    """
    text = F.col(text) if isinstance(text, str) else text

    def kept(hashes: Column) -> Column:
        smallest = F.slice(F.sort_array(hashes), 1, 1)
        return let(
            _below(hashes, scale),
            lambda low: F.when(F.size(low) > 0, F.sort_array(F.array_distinct(low))).otherwise(smallest),
        )

    hashes = let(
        split_words(F.lower(text)),
        lambda words: F.when(F.size(words) >= 5, window_hashes(words, 5))
        .when(F.size(words) > 0, F.array(F.xxhash64(F.array_join(words, " "))))
        .otherwise(F.array().cast("array<bigint>")),
    )
    return let(hashes, kept)


def as_text(fingerprint: str | Column) -> Column:
    """The fingerprint as comma-joined hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.hex(h))), ",")


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty fingerprints are alike."""
    common = F.size(F.array_intersect(a, b))
    return let(common, lambda n: F.coalesce(F.try_divide(n, F.size(a) + F.size(b) - n), F.lit(1.0)).cast("double"))


def containment(part: str | Column, whole: str | Column, scale: int = SCALE) -> Column:
    """Estimated share of ``part`` found in ``whole``, 0 to 1; an empty part is
    contained in everything. Null where the part is too short to tell: it has no
    hash below the fraction, so a longer text need not keep the one it has."""
    share = let(_below(part, scale), lambda low: F.try_divide(F.size(F.array_intersect(low, whole)), F.size(low)))
    return F.when(F.size(part) == 0, 1.0).otherwise(share).cast("double")


def merged(fingerprints: DataFrame, by: str, fingerprint: str = "fingerprint", scale: int = SCALE) -> DataFrame:
    """One fingerprint per value of ``by``: the union of its documents', without
    hashes that short texts keep though they lie above the fraction. The
    result has one row per hash (``by``, hash), so a large collection is never
    gathered in one row."""
    return fingerprints.select(by, F.explode(_below(fingerprint, scale)).alias("hash")).distinct()
