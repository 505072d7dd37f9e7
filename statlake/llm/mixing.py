"""Mix sources to target weights: how many words of each document a training mix takes.

Every source has a target in words. The mix consists of blocks of equally many words, and the
blocks are apportioned by Sainte-Laguë's method: the next block always goes where the target
divided by 1, 3, 5, ... is highest. A large source is dealt to shards of a few thousand documents,
and each shard gets a whole number of blocks of its own, so no task ever holds a whole source.
Within a shard, documents lie in seeded random order, and its blocks are spread evenly over
them; where a shard has fewer blocks than its quota, all are taken once before any is taken twice.

Only Spark's own functions are used. Texts are read once, to count their words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.llm.storage import stored
from statlake.operators.ranking import number_rows

WORD = r"[^\x20\x09-\x0D]+"
SHARD_DOCS = 4096


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 16,
    seed: int = 1,
) -> DataFrame:
    """Take words of documents (doc_id, text, source) so that sources come near their targets.

    Sources in code point order, NULL last, have the given weights in turn. Together their targets
    are `share` of all words; no target exceeds `most_repeats` times its source's words, and what is
    over goes to the others by weight. `share` must not exceed `most_repeats`.

    Returns a row per input row: doc_id, size (words), source_size, target (of its source) and taken
    (words taken, repeats counted, at most `most_repeats` times its size). NULL and blank texts have no
    words and nothing is taken. Repeated rows count as documents of their own. Other columns are ignored.
    """
    text = F.col("text").cast("string")
    sized = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", text).alias("turn"),
        ),
        "sizes",
    )
    sources = stored(_with_targets(sized, weights, share, most_repeats), "sources")
    shard = F.pmod(F.col("turn"), F.ceil(F.col("docs") / SHARD_DOCS)).alias("shard")
    dealt = sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "turn", "source_size", "target", "place", shard
    )
    shards = dealt.groupBy("place", "shard", "target", "source_size").agg(F.sum("size").alias("words")).where("words > 0")
    claim = F.col("target") * F.col("words") / F.col("source_size") / block_words
    quotas = apportion(stored(shards.select("place", "shard", "words", claim.alias("claim")), "shards"))
    blocks = F.ceil(F.col("words") / block_words)
    quotas = quotas.select("place", "shard", blocks.alias("blocks"), F.least("quota", blocks * most_repeats).alias("quota"))

    order = Window.partitionBy("place", "shard").orderBy("turn", "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.join(quotas, ["place", "shard"], "left").withColumn("end", end)
    once = F.expr("quota div blocks") * F.col("size")
    more = _chosen_before(F.col("end"), block_words) - _chosen_before(F.col("end") - F.col("size"), block_words)
    return placed.select("doc_id", "size", "source_size", "target", F.coalesce(once + more, F.lit(0)).cast("long").alias("taken"))


def _with_targets(sized: DataFrame, weights: Sequence[float], share: float, most_repeats: int) -> DataFrame:
    """One row per source with its place in order, documents, words and target."""
    sources = sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    sources = number_rows(sources, "place", F.col("source").asc_nulls_last())
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weight = F.element_at(turns, (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = stored(sources.withColumn("weight", weight), "weights")
    most = F.col("source_size") * most_repeats
    # Targets are weight * level, or the most a source may give. The level rises as full sources drop out.
    level, full = 0.0, None
    while True:
        is_full = F.col("weight") * level >= most
        now = sources.agg(
            F.count_if(is_full).alias("full"),
            F.sum("source_size").alias("all"),
            F.sum(F.when(is_full, most)).alias("given"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("weight"),
        ).first()
        if now["full"] == full or not now["weight"]:
            return sources.select("source", "docs", "source_size", "place", F.least(F.col("weight") * level, most.cast("double")).alias("target"))
        full, level = now["full"], (share * now["all"] - (now["given"] or 0)) / now["weight"]


def apportion(claims: DataFrame) -> DataFrame:
    """Add `quota` to rows with a `claim` and a unique (place, shard): whole numbers by Sainte-Laguë's method.

    The quotas add up to the rounded sum of the claims. A row's quotients are claim / 0.5, claim / 1.5
    and so on. Those above the highest possible last quotient win for certain, and only the few
    down to the lowest possible one, about one for each row, are ranked.
    """
    all_ = claims.agg(F.count("*").alias("rows"), F.sum("claim").alias("claim")).first()
    total, rows = all_["claim"] or 0.0, all_["rows"]
    seats = round(total)
    low = total / (seats + rows / 2 + 1) if rows else 1.0
    high = total / (seats - rows / 2 - 1) if seats > rows / 2 + 1 else None
    certain = F.greatest(F.lit(0), F.ceil(F.col("claim") / high - 0.5)) if high else F.lit(0)
    last = F.floor(F.col("claim") / low - 0.5) if low else F.lit(-1)
    claims = claims.withColumn("certain", certain.cast("long")).withColumn("last", last.cast("long"))
    left = seats - (claims.agg(F.sum("certain")).first()[0] or 0)
    open_ = claims.where("last >= certain").select("place", "shard", "claim", F.explode(F.sequence("certain", "last")).alias("k"))
    open_ = open_.select("place", "shard", "k", (F.col("claim") / (F.col("k") + 0.5)).alias("quotient"))
    ranked = number_rows(open_, "rank", F.col("quotient").desc(), F.col("place").asc(), F.col("shard").asc(), F.col("k").asc())
    won = ranked.where(F.col("rank") <= left).groupBy("place", "shard").agg(F.count("*").alias("won"))
    quota = F.col("certain") + F.coalesce("won", F.lit(0))
    return claims.join(won, ["place", "shard"], "left").withColumn("quota", quota).drop("certain", "last", "won")


def _chosen_before(word: Column, block_words: int) -> Column:
    """How many words before `word` lie in the chosen blocks: quota % blocks of them, evenly spread."""
    chosen = F.col("quota") % F.col("blocks")
    block = F.floor(word / block_words)
    before, with_own = (F.floor(b * chosen / F.col("blocks")) for b in (block, block + 1))
    return before * block_words + (with_own - before) * (word - block * block_words)
