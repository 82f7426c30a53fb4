"""Joins on keys that few rows match, or that very many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64-bit words in the bitmap: at most 262,144 rows of 16 bytes are broadcast.
FILTER_WORDS = 1 << 18
#: Rows of one key that a task may always take, and the share of all rows above which a key is dealt to several tasks.
FEW_ROWS, LARGE_SHARE = 10_000, 1 / 1000


def mark_likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """`rows` with `likely`: true wherever `wanted` has their `key`, and false for most others.

    A bitmap of the hashed keys is broadcast. It has at most FILTER_WORDS rows however many keys there are; when it
    fills up, more rows are marked and a join that follows has the same result.
    """
    word = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)).alias("word")
    bit = F.expr(f"shiftleft(1L, cast(pmod(shiftright(xxhash64({key}), 32), 64) AS int))")
    bitmap = wanted.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    likely = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return rows.withColumn("word", word).join(F.broadcast(bitmap), "word", "left").withColumn("likely", likely).drop("word", "bits")


def spread_join(rows: DataFrame, facts: DataFrame, on: list[str], counts: DataFrame, total: int) -> DataFrame:
    """The inner join of `rows` with `facts`, where the rows of a frequent key go to several tasks.

    `counts` tells how many rows (`n`) a key has, and `total` how many there are in all. Fewer than 1 / LARGE_SHARE keys can
    be frequent, so their list is broadcast, and their facts are copied at most twice that often.
    """
    share = max(FEW_ROWS, int(total * LARGE_SHARE))
    frequent = F.broadcast(counts.where(F.col("n") > share).select(*on, F.ceil(F.col("n") / share).cast("int").alias("parts")))
    others = [c for c in rows.columns if c not in on]
    dealt = rows.join(frequent, on, "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64(*others), "parts"), F.lit(0)).cast("int"))
    copied = facts.join(frequent, on, "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    return dealt.drop("parts").join(copied.drop("parts"), [*on, "part"]).drop("part")
