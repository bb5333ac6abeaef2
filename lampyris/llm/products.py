"""Exact top-k search by inner product, with vectors grouped by their length.

A product is the cosine of the angle between two vectors times both lengths. For a query whose
k-th best score so far is known, a group of vectors no longer than some length thus asks for a
least cosine, the group's local threshold, and

- above 1 no vector of the group can enter the result, and the group is skipped;
- where it is high, a candidate's direction must be close to the query's in every coordinate, and
  only those that are close in the query's strongest one are looked at;
- where it is low, only the candidates that are too short can be left out.

What remains is verified by its exact product.

Vectors are sorted by length over all partitions and numbered, so that groups have equal sizes
however often a length or vector occurs. The longest group meets all queries first and gives them
a threshold; queries then go only to the groups that can still add to their results. Groups and
blocks of queries both have a bounded size, and one task works on one of each.

A vector that is null, or holds a null, an infinity or a NaN, takes no part. Of vectors with
different numbers of components, the shorter counts as ending in zeros; an empty one thus scores
0. Repeated rows are candidates each for itself; rows with the query's own id are none. Of queries
that share an id, the one with the least vector is asked. Without queries there are no rows. Scores
beyond 64 bits are given as the nearest 64-bit number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampyris.operators.ranking import sort_positions
from lampyris.session import ensure_checkpoint_dir

# Components become whole numbers of this many units.
UNITS = 1024
# Vectors in one group, and queries in one block, at most.
GROUP = 65_536
BLOCK = 16_384
# Vectors of a group that share one local threshold, and queries compared with them at once.
BUCKET = 1_024
# From this cosine on, candidates are chosen by a coordinate.
STEEP = 0.9
_FAR = np.iinfo(np.int64)


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers, the short ones filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), max(int(lengths.max(initial=0)), 1)))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return np.floor(UNITS * out)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of all rows, exact up to 64 bits."""
    near = a @ b.T
    reach = np.sqrt((a * a).sum(1).max(initial=0) * (b * b).sum(1).max(initial=0))
    if reach < 2**52:  # no sum on the way to a product is larger
        return near.astype(np.int64)
    whole = [np.clip(m, -(2.0**62), 2.0**62).astype(np.int64) for m in (a, b)]
    exact = whole[0] @ whole[1].T  # right whenever the result fits, whatever overflows before
    return np.where(np.abs(near) < 2.0**63, exact, np.where(near > 0, _FAR.max, _FAR.min))


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query, ties to the smaller id."""
    order = np.lexsort((ids, ~scores, query))  # ~ turns the order around without an overflow
    query, ids, scores = query[order], ids[order], scores[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], ids[keep], scores[keep]


def search(queries: pa.Table, candidates: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates (id, vector) that may be among the k best of a query (id, vector, least): query's row, id, score."""
    q, c = matrix(queries["vector"].combine_chunks()), matrix(candidates["vector"].combine_chunks())
    width = max(q.shape[1], c.shape[1])
    q, c = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, c))
    own, ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
    least = queries["least"].fill_null(_FAR.min).to_numpy().copy()
    long_q, long_c = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    order = np.lexsort((ids, -long_c))
    c, ids, long_c = c[order], ids[order], long_c[order]
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def keep(rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        nonlocal found
        good = (scores >= least[rows]) & (ids[columns] != own[rows])
        found = best(*(np.concatenate(x) for x in zip(found, (rows[good], ids[columns][good], scores[good]))), k)
        last = np.flatnonzero(np.append(np.diff(found[0]) != 0, True))
        full = last[np.diff(np.append(-1, last)) == k]
        least[found[0][full]] = np.maximum(least[found[0][full]], found[2][full])

    for start in range(0, len(c), BUCKET):
        bucket, lengths = c[start : start + BUCKET], long_c[start : start + BUCKET]
        with np.errstate(divide="ignore", invalid="ignore"):
            threshold = np.where(long_q * lengths[0] > 0, least / (long_q * lengths[0]), np.where(least > 0, 2.0, -1.0))
        threshold -= 1e-9  # rounding must not lose a candidate
        steep = np.flatnonzero((threshold >= STEEP) & (threshold <= 1))
        if len(steep):
            angles = np.arccos(np.clip(bucket / np.maximum(lengths, 1e-300)[:, None], -1, 1))
            for i in steep:
                strongest = np.argmax(np.abs(q[i]))
                mine = np.arccos(np.clip(q[i, strongest] / long_q[i], -1, 1))
                at = np.flatnonzero(np.abs(angles[:, strongest] - mine) <= np.arccos(threshold[i]) + 1e-6)
                keep(np.full(len(at), i), start + at, products(q[i : i + 1], bucket[at])[0])
        flat = np.flatnonzero(threshold < STEEP)
        for some in np.split(flat, range(BUCKET, len(flat), BUCKET)):
            if len(some):
                # The longest candidates come first; the least demanding query decides how many are needed.
                n = int((lengths >= (threshold[some] * lengths[0]).min()).sum())
                scores = np.where(own[some][:, None] == ids[start : start + n], _FAR.min, products(q[some], bucket[:n]))
                bar = np.partition(scores, n - k, axis=1)[:, n - k] if n > k else np.full(len(some), _FAR.min)
                rows, columns = np.nonzero(scores >= np.maximum(bar, least[some])[:, None])
                keep(some[rows], start + columns, scores[rows, columns])
    return found


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates of highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding, an array of numbers; a component x counts as
    ``floor(1024 * x)``. Ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        # No component is further from 0 than this; an upper bound of the length is enough here.
        reach = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.abs(x) * float(UNITS) + 1, 2)))
        return df.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), reach.alias("reach"))

    ordered = sort_positions(usable(vectors), [F.col("reach").desc(), "id"])
    asked = usable(queries).groupBy("id").agg(F.min(F.struct("vector", "reach")).alias("q")).select("id", "q.*")
    n, n_asked = vectors.count(), queries.count()
    groups = max(-(-n // GROUP), int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = -(-n_asked // BLOCK) or 1
    size = -(-n // groups) or 1
    grouped = ordered.withColumn("group", F.floor((F.col("position") - 1) / size).cast("int")).drop("position")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    spread = grouped.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).drop("reach")

    def compare(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        rows, ids, scores = search(mine, theirs, k) if len(mine) and len(theirs) else ([], [], [])
        return pa.table({"query_id": mine["id"].take(pa.array(rows, pa.int64())), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.int64())})

    def matched(asked: DataFrame, spread: DataFrame) -> DataFrame:
        pairs = asked.groupBy("group", "block").cogroup(spread.groupBy("group", "block"))
        return pairs.applyInArrow(compare, "query_id long, vec_id long, score long")

    first = asked.withColumn("group", F.lit(0)).withColumn("least", F.lit(None).cast("long"))
    leaders = matched(first, spread.where("group = 0")).checkpoint()
    known = leaders.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    longest = grouped.where("group > 0").groupBy("group").agg(F.max("reach").alias("longest"))
    others = asked.join(known, "id", "left").withColumn("group", F.explode(F.sequence(F.lit(1), F.lit(max(groups - 1, 1)))))
    promising = F.col("least").isNull() | (F.col("reach") * F.col("longest") * (1 + 1e-9) >= F.col("least"))
    others = others.join(longest, "group").where(promising).drop("longest")
    every = leaders.unionByName(matched(others, spread.where("group > 0")))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_products_job(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """The ten best partners of each vector whose id is divisible by ``every``, among all vectors."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0))
