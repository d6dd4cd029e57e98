"""Near-duplicate postings: pairs with high TF-IDF cosine similarity.

Vectors are sparse rows ``(job_id, bucket, weight)``; weights are
non-negative, so a dot product only gains from shared buckets.

Exact pairs are found by comparing blocks of vectors as matrices. Hashed bigram vectors
fill a third of their 350 buckets and lie nearly at right angles to each other, so rare
buckets, pivots and the triangle inequality rule out hardly any pair; a matrix product
compares a million pairs in some milliseconds instead. Postings can only be compared
within groups (such as companies), and a group of any size is cut into blocks: each pair
of blocks is a task of its own with two blocks in memory, and only what is found leaves it.

Approximate pairs use random-hyperplane (sign) hashing: each band of ``bits``
signs must agree for two postings to become candidates, in any of ``bands``
bands, and the signs of all bands must not differ too often; candidates are verified
exactly, so no returned pair is below the threshold and misses fall with more bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import reuse

BLOCK_VECTORS = 1000  # vectors on either side of a matrix product
SKETCH_DEVIATIONS = 6  # how far above the expected number the differing signs of a similar pair may be


def unit_vectors(features: DataFrame) -> DataFrame:
    """``(job_id, bucket, u)`` with each posting's weights scaled to unit norm;
    postings whose vector is all zero are left out."""
    norms = features.groupBy("job_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"))
    return (
        features.where(F.col("weight") != 0)
        .join(norms.where(F.col("_norm") > 0), "job_id")
        .select("job_id", "bucket", (F.col("weight") / F.col("_norm")).alias("u"))
    )


def _vectors(units: DataFrame) -> DataFrame:
    """One row for each posting: ``job_id``, its ``buckets`` in order and their weights ``u``."""
    vectors = units.groupBy("job_id").agg(F.sort_array(F.collect_list(F.struct("bucket", "u"))).alias("_v"))
    return vectors.select("job_id", F.col("_v.bucket").alias("buckets"), F.col("_v.u").alias("u"))


def _dense(buckets: pd.Series, u: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of a matrix."""
    dense = np.zeros((len(buckets), width))
    if len(buckets):
        dense[np.repeat(np.arange(len(buckets)), buckets.map(len)), np.concatenate(buckets.to_numpy())] = np.concatenate(u.to_numpy())
    return dense


def _block_pairs(units: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Every vector once for each pair of blocks that its own block is in: ``group, first, second, block, job_id``
    and its ``buckets`` and weights ``u``. Groups of one vector are left out."""
    vectors = _vectors(units)
    grouped = vectors.withColumn("group", F.lit("")) if groups is None else vectors.join(groups, "job_id")
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    blocks = F.ceil(F.col("_n") / BLOCK_VECTORS).cast("int")
    dealt = grouped.join(sizes, "group").withColumn("_blocks", blocks)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("job_id"), "_blocks").cast("int"))
    paired = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return paired.select(
        "group", F.least("block", "_other").alias("first"), F.greatest("block", "_other").alias("second"), "block", "job_id", "buckets", "u"
    )


def _matches(rows: pd.DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a block pair that reach the threshold, smaller job_id first, and their cosines."""
    dense = _dense(rows["buckets"], rows["u"], int(max(b.max() for b in rows["buckets"])) + 1)
    ids = rows["job_id"].to_numpy()
    left = (rows["block"] == rows["first"]).to_numpy()
    right = (rows["block"] == rows["second"]).to_numpy()
    cosines = dense[left] @ dense[right].T
    i, j = np.nonzero(cosines >= threshold)
    a, b, found = ids[left][i], ids[right][j], cosines[i, j]
    if rows["first"].iat[0] == rows["second"].iat[0]:  # a block with itself has each pair twice
        once = a < b
        a, b, found = a[once], b[once], found[once]
    return np.minimum(a, b), np.maximum(a, b), found


def similar_pairs(features: DataFrame, threshold: float = 0.9, groups: DataFrame | None = None) -> DataFrame:
    """All unordered pairs with cosine >= ``threshold``: ``job_id_a < job_id_b, cosine``.

    With ``groups`` (``job_id``, ``group``: string, not null), only pairs within a group.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("job_id_a", "job_id_b", "cosine"), _matches(rows, threshold), strict=True)))

    pairs = _block_pairs(unit_vectors(features), groups).groupBy("group", "first", "second")
    return pairs.applyInPandas(compare, "job_id_a long, job_id_b long, cosine double")


def postings_with_partner(features: DataFrame, threshold: float, groups: DataFrame | None = None) -> DataFrame:
    """``job_id`` of each posting that is in some pair of ``similar_pairs``.

    Tasks return postings, not pairs, so thousands of copies of a text cost no more than
    their comparison.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b, _ = _matches(rows, threshold)
        return pd.DataFrame({"job_id": np.union1d(a, b)})

    pairs = _block_pairs(unit_vectors(features), groups).groupBy("group", "first", "second")
    return pairs.applyInPandas(compare, "job_id long").distinct()


def _hyperplane_signs(spark, bands: int, bits: int, num_buckets: int, seed: int) -> DataFrame:
    """``(band, bit, bucket, sign)``: random +-1 hyperplane coordinates from a hash.

    The table has bands x bits x num_buckets rows, fixed by the parameters.
    """
    planes = spark.range(bands * bits).select(
        (F.col("id") / bits).cast("int").alias("band"),
        (F.col("id") % bits).cast("int").alias("bit"),
        F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias("bucket"),
    )
    h = F.xxhash64(F.lit(seed), F.col("band"), F.col("bit"), F.col("bucket"))
    return planes.withColumn("sign", F.when(F.pmod(h, F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0)))


def _sketches(vectors: DataFrame, bands: int, bits: int, num_buckets: int, seed: int) -> DataFrame:
    """``job_id``, ``keys`` (the signs of each band as a number) and the same signs packed
    into ``word0``, ``word1``, ..., with ``63 // bits`` whole bands in each."""
    # bands x bits x num_buckets rows, fixed by the parameters.
    rows = _hyperplane_signs(vectors.sparkSession, bands, bits, num_buckets, seed).toPandas()
    planes = np.zeros((num_buckets, bands * bits))
    planes[rows["bucket"], rows["band"] * bits + rows["bit"]] = rows["sign"]
    per_word = 63 // bits
    words = [f"word{i}" for i in range(-(-bands // per_word))]

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signs = (_dense(batch["buckets"], batch["u"], num_buckets) @ planes >= 0).reshape(len(batch), bands, bits)
            keys = signs @ (1 << np.arange(bits, dtype=np.int64))
            out = pd.DataFrame({"job_id": batch["job_id"], "keys": list(keys)})
            for i, word in enumerate(words):
                part = keys[:, i * per_word : (i + 1) * per_word]
                out[word] = part @ (1 << (bits * np.arange(part.shape[1], dtype=np.int64)))
            yield out

    return vectors.mapInPandas(sketch, f"job_id long, keys array<long>, {', '.join(f'{w} long' for w in words)}")


def _close_sketches(sketches: DataFrame, bands: int, bits: int, threshold: float) -> DataFrame:
    """Pairs that agree in a band and, over all signs, as often as a cosine of ``threshold`` makes likely.

    A pair is given once, in the first band that it shares, so that neither unlike vectors
    nor repeats leave the join.
    """
    words = [c for c in sketches.columns if c.startswith("word")]
    banded = sketches.select("job_id", *words, F.posexplode("keys").alias("band", "key"))
    a, b = (banded.select("band", "key", *(F.col(c).alias(f"{c}_{side}") for c in ("job_id", *words))) for side in "ab")
    differ = [F.col(f"{w}_a").bitwiseXOR(F.col(f"{w}_b")) for w in words]
    share = float(np.arccos(threshold)) / np.pi
    signs = bands * bits
    most = signs * share + SKETCH_DEVIATIONS * (signs * share * (1 - share)) ** 0.5
    near = reduce(Column.__add__, (F.bit_count(d) for d in differ)) <= int(most)
    per_word = 63 // bits
    for band in range(bands - 1):
        mask = ((1 << bits) - 1) << (bits * (band % per_word))
        near &= (F.col("band") <= band) | (differ[band // per_word].bitwiseAND(F.lit(mask).cast("long")) != 0)
    return a.join(b, ["band", "key"]).where((F.col("job_id_a") < F.col("job_id_b")) & near).select("job_id_a", "job_id_b")


def _vector_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Cosine of each ``(job_id_a, job_id_b)`` pair; a vector moves as one row."""

    def dots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                rows = batch.iloc[start : start + BLOCK_VECTORS]
                width = int(max(b.max() for side in "ab" for b in rows[f"buckets_{side}"])) + 1
                left, right = (_dense(rows[f"buckets_{side}"], rows[f"u_{side}"], width) for side in "ab")
                yield pd.DataFrame({"job_id_a": rows["job_id_a"], "job_id_b": rows["job_id_b"], "cosine": np.einsum("ij,ij->i", left, right)})

    a, b = (vectors.select(*(F.col(c).alias(f"{c}_{side}") for c in ("job_id", "buckets", "u"))) for side in "ab")
    return pairs.join(a, "job_id_a").join(b, "job_id_b").mapInPandas(dots, "job_id_a long, job_id_b long, cosine double")


def approx_similar_pairs(
    features: DataFrame,
    threshold: float = 0.9,
    bands: int = 24,
    bits: int = 12,
    num_buckets: int = 350,
    seed: int = 17,
) -> DataFrame:
    """Pairs with cosine >= ``threshold`` found by sign hashing, each verified exactly.

    Two vectors at angle a agree on one sign with probability ``1 - a / pi``
    (0.86 at cosine 0.9), so a band of 12 signs matches with probability 0.15
    and at least one of 24 bands with probability 0.98. Unrelated postings stand at
    about 74 degrees and share a band in one of 25 pairs. All their signs together tell
    them apart from similar ones, so their vectors are not fetched.
    """
    vectors = reuse(_vectors(unit_vectors(features)))
    sketches = _sketches(vectors, bands, bits, num_buckets, seed)
    close = _close_sketches(reuse(sketches), bands, bits, threshold)
    return _vector_cosines(close, vectors).where(F.col("cosine") >= threshold)


def nearest_to_exemplars(pair_scores: DataFrame, matches: DataFrame, k: int = 20) -> DataFrame:
    """For each exemplar, the ``k`` postings (other than its own) with the highest cosine.

    ``row_number() <= k`` lets Spark keep only k rows per exemplar in each task
    before the final ranking, so an exemplar never gathers all postings in one
    place.
    """
    ex = matches.select("exemplar_id", F.col("job_id").alias("exemplar_job_id"))
    scored = (
        pair_scores.where(F.col("cosine").isNotNull())
        .join(F.broadcast(ex), "exemplar_job_id")
        .where(F.col("job_id") != F.col("exemplar_job_id"))
    )
    w = Window.partitionBy("exemplar_id").orderBy(F.col("cosine").desc(), F.col("job_id"))
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("exemplar_id", F.col("rank").cast("int").alias("rank"), "job_id", "cosine")
