"""Uniform shuffle of documents into shards of exact sizes.

How many rows each partition sends to each shard is drawn first: a matrix whose rows
add up to the partitions' counts and whose columns add up to the shards' sizes, with the
probability that a full shuffle would give it (multivariate hypergeometric).  Each
partition then deals its rows in a random order by its row of the matrix, the rows are
exchanged, and each shard is permuted once more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.storage import stored
from crease.sources.tables import read_table

SHARDS = 16
SEED = 20240917
# Rows that the second permutation sorts together.
BUCKET_ROWS = 1 << 14
# numpy draws from smaller populations only.
NUMPY_POPULATION = 10**9


def draw_one(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows are good, drawn from good and bad ones without replacement."""
    total = good + bad
    if taken == 0 or good == 0:
        return 0
    if total < NUMPY_POPULATION:
        return int(rng.hypergeometric(good, bad, taken))
    # The odds of each count follow from those of its neighbour.  Beyond twelve standard
    # deviations, and some more for small means, nothing is left that a double could show.
    share = good / total
    reach = 50 + int(12 * (taken * share * (1 - share)) ** 0.5)
    likely = (taken + 1) * (good + 1) // (total + 2)
    counts = np.arange(max(0, taken - bad, likely - reach), min(good, taken, likely + reach) + 1)
    k = counts[:-1].astype(float)
    steps = np.log((good - k) / (k + 1)) + np.log((taken - k) / (bad - taken + k + 1))
    odds = np.concatenate([[0.0], np.cumsum(steps)])
    summed = np.cumsum(np.exp(odds - odds.max()))
    return int(counts[min(np.searchsorted(summed, rng.random() * summed[-1], "right"), len(counts) - 1)])


def draw_matrix(counts: list[int], sizes: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard."""
    rng = np.random.default_rng(seed)
    left = list(sizes)
    matrix = np.zeros((len(counts), len(sizes)), np.int64)
    for p, count in enumerate(counts):
        rest, others = count, sum(left)
        for s, room in enumerate(left):
            others -= room
            matrix[p, s] = draw_one(rng, room, others, rest)
            rest -= matrix[p, s]
        left = [room - sent for room, sent in zip(left, matrix[p].tolist())]
    return matrix


def shuffle_into_shards(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Every row of ``documents`` with its ``shard`` and its ``slot`` there.

    Shard sizes differ by at most one row; slots run from 0 without gaps.  Texts, ids
    and repeated rows play no part, so nulls are dealt like other rows; an empty table
    gives an empty result.  Input columns named ``shard`` or ``slot`` are replaced.

    The input must give the same rows in the same partitions when it is read again, as
    files do; a partition that changes size fails the job.
    """
    spark = documents.sparkSession
    columns = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    numbered = documents.select(
        F.struct(*columns).alias("row"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"),
    )
    counted = numbered.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").collect()
    counts = [row.n for row in counted]
    total = sum(counts)
    sizes = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = draw_matrix(counts, sizes, seed)
    shared = spark.sparkContext.broadcast({row.part: matrix[k] for k, row in enumerate(counted)})

    orders: dict[int, np.ndarray] = {}

    @F.arrow_udf("int")
    def deal(parts: pa.Array, places: pa.Array) -> pa.Array:
        places = places.to_numpy(zero_copy_only=False)
        part = parts[0].as_py() if len(parts) else 0
        sent = shared.value[part]
        if len(places) and places.max() >= sent.sum():
            raise RuntimeError(f"partition {part} has more rows than when it was counted")
        if part not in orders:
            orders.clear()
            labels = np.repeat(np.arange(len(sent), dtype=np.int32), sent)
            orders[part] = np.random.default_rng([seed, part]).permutation(labels)
        return pa.array(orders[part][places])

    buckets = max(1, -(-total // (shards * BUCKET_ROWS)))
    # A row's random key depends on its partition and place alone, so a repeated task deals alike.
    key = F.xxhash64(F.lit(seed), "part", "place")
    dealt = numbered.withColumn("shard", deal("part", "place")).withColumn("key", key)
    dealt = dealt.withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))
    sizes_of = stored(dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n")), "shard-buckets")
    ahead = F.coalesce(F.expr("sum(n) over (partition by shard order by bucket rows between unbounded preceding and 1 preceding)"), F.lit(0))
    starts = sizes_of.select("shard", "bucket", ahead.alias("start"))
    within = F.expr("row_number() over (partition by shard, bucket order by key, part, place)")
    return (
        dealt.withColumn("slot", within - 1)
        .join(starts, ["shard", "bucket"])
        .select("row.*", "shard", (F.col("slot") + F.col("start")).alias("slot"))
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 16 shards whose counts differ by at most one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    dealt = shuffle_into_shards(read_table(spark, root, "documents").select("doc_id", "text"))
    return dealt.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
