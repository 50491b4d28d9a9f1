"""Document fingerprints from spot signatures: content words that follow common words.

Running text is full of common words; menus and lists are not. Each common word (the anchor) that
stands right before a content word starts a signature: the anchor and the next two content words,
with common words between them left out. A document's fingerprint is the set of its signatures.
Edits change only the signatures they touch, so the Jaccard index of two sets says how much running
text two documents share.

The fingerprint text begins with the set's length. Sets of very different lengths can't be alike, so
:func:`likeness` compares two fingerprints' elements only if the lengths allow the likeness asked for.

Texts without any anchor (short titles, languages not covered) use every word as an anchor. Null and
empty texts have an empty set; two empty sets are alike, an empty and another set are not. Equal
texts always have equal fingerprints, whatever the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinklab.llm.texts import lower_ascii, words

# The most common function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from has have in is it not of on or that the this to was were will with",
    "auf das dem den der des die ein eine im ist mit nicht sich und von zu",
    "au aux ce dans des du elle est et il la le les par pas pour que qui sur un une",
    "como con de del el en es los las lo más no para por se su una y",
)
HASH_BITS = 40


def with_signatures(rows: DataFrame, text: str, to: str) -> DataFrame:
    """Add column ``to``: the sorted distinct signatures of column ``text``, as 40-bit hashes.

    Every array that is read twice is a column of its own, so that it is computed once.
    """
    common = sorted({w for line in COMMON_WORDS for w in line.split()})
    plain = F.regexp_replace(lower_ascii(F.coalesce(F.col(text), F.lit(""))), r"""[.,;:!?"'()]+""", " ")
    rows = rows.withColumn("spot_words", words(plain))
    before = F.concat(F.array(F.lit("")), F.col("spot_words"))
    pairs = F.zip_with("spot_words", F.slice(before, 1, F.size("spot_words")), lambda w, b: F.struct(w.alias("w"), b.alias("b")))
    # Content words with the word before each; a chain goes on with the next content word.
    rows = rows.withColumn("spot_content", F.filter(pairs, lambda x: ~x["w"].isin(common)))
    following = F.slice("spot_content", 2, F.greatest(F.size("spot_content"), F.lit(1)))

    def chains(anchored: bool) -> Column:
        def chain(x: Column, y: Column) -> Column:
            found = F.shiftrightunsigned(F.xxhash64(x["b"], x["w"], y["w"]), 64 - HASH_BITS)
            return F.when(x["b"].isin(common), found) if anchored else found

        return F.sort_array(F.array_distinct(F.filter(F.zip_with("spot_content", following, chain), lambda x: x.isNotNull())))

    rows = rows.withColumn("spot_found", chains(anchored=True))
    whole = F.array(F.shiftrightunsigned(F.xxhash64(F.array_join("spot_words", " ")), 64 - HASH_BITS))
    rest = F.when(F.size("spot_content") > 0, chains(anchored=False)).when(F.size("spot_words") > 0, whole).otherwise(F.array().cast("array<bigint>"))
    return rows.withColumn(to, F.when(F.size("spot_found") > 0, F.col("spot_found")).otherwise(rest)).drop(
        "spot_words", "spot_content", "spot_found"
    )


def fingerprint(signatures: Column) -> Column:
    """The text form of a signature set: its length, then the signatures in hexadecimal."""
    return F.concat_ws(":", F.size(signatures), F.array_join(F.transform(signatures, lambda x: F.lower(F.hex(x))), "."))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard index of two signature sets, or 0 if their lengths rule out ``at_least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(large == 0, 1.0)
        .when((small == 0) | (small < large * at_least), 0.0)
        .otherwise(shared / (small + large - shared))
    )


def compare_texts(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint column ``text`` and compare it with other text columns of the same row.

    ``others`` maps a column to the prefix of its two results, ``{prefix}_fingerprint`` and ``near_{prefix}``.
    """
    rows = with_signatures(rows, text, "own_signatures").withColumn("fingerprint", fingerprint(F.col("own_signatures")))
    for column, prefix in others.items():
        rows = with_signatures(rows, column, "other_signatures").withColumns({
            f"{prefix}_fingerprint": fingerprint(F.col("other_signatures")),
            f"near_{prefix}": likeness(F.col("own_signatures"), F.col("other_signatures")),
        }).drop("other_signatures")
    return rows.drop("own_signatures")
