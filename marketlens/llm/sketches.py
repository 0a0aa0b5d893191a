"""Threshold sketches of texts: all shingle hashes below a fixed fraction of the hash range.

Two sketches are samples of the same hash range however long their texts are, so the share of
one that lies in the other estimates containment even between a note and a book, and the sketch
of several texts together is the union of theirs. Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5        # words in a shingle
FRACTION = 0.25  # share of the hash range that is retained


def text_sketch(text: Column, width: int = WIDTH, fraction: float = FRACTION) -> Column:
    """``hashes``, the sorted distinct retained shingle hashes of a text, and ``least``, its smallest hash.

    Words are runs without white space, case ignored. A text with fewer words than ``width`` is
    one shingle; a null or blank text has none, and ``least`` is null. Of a few words often no hash
    is retained; ``least`` then tells such a text from others, but is no part of the sample.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        shingles = F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0)))
        return F.when(F.size(w) > 0, F.transform(shingles, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])))

    def sketch(h: Column) -> Column:
        below = F.filter(h, lambda x: x < F.lit(int(-2 ** 63 + fraction * 2 ** 64)))
        return F.struct(F.coalesce(F.array_sort(F.array_distinct(below)), F.array().cast("array<bigint>")).alias("hashes"),
                        F.array_min(h).alias("least"))

    # Nested one-element arrays make Spark evaluate the words and the hashes once each.
    return F.transform(F.transform(F.array(words), hashes), sketch)[0]


def fingerprint(sketch: Column) -> Column:
    """A sketch as text, sixteen hexadecimal digits a hash: the retained ones or else the smallest.

    Only blank texts have an empty fingerprint.
    """
    shown = F.when(F.size(sketch["hashes"]) > 0, sketch["hashes"]).otherwise(F.array_compact(F.array(sketch["least"])))
    return F.array_join(F.transform(shown, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other holds, from 0 to 1.

    A text without retained hashes is known from equal texts only (1) and counts as unlike any
    other (0); so does a blank one.
    """
    smaller = F.least(F.size(a["hashes"]), F.size(b["hashes"]))
    return (F.when(a == b, 1.0).when(smaller == 0, 0.0)
            .otherwise(F.size(F.array_intersect(a["hashes"], b["hashes"])) / smaller))


def merge_sketches(df: DataFrame, keys: list[str], sketch: str = "sketch") -> DataFrame:
    """The sketch of each group's texts taken together, one row per retained hash."""
    return df.select(*keys, F.explode(F.col(sketch)["hashes"]).alias("hash")).distinct()


def compare_with(docs: DataFrame, others: dict[str, Column], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with the ``fingerprint`` of ``text``, and ``<name>_fingerprint`` and ``near_<name>`` of each other text."""
    sketched = docs.select(*keep, text_sketch(F.col(text)).alias("_own"), *[text_sketch(c).alias(f"_{name}") for name, c in others.items()])
    return sketched.select(*keep, fingerprint(F.col("_own")).alias("fingerprint"),
                           *[fingerprint(F.col(f"_{name}")).alias(f"{name}_fingerprint") for name in others],
                           *[containment(F.col("_own"), F.col(f"_{name}")).alias(f"near_{name}") for name in others])
