"""Balanced label propagation: documents with links between them share a shard where room allows.

Documents start in shards chosen by a hash. In every round, linked documents move towards the shard
that most of their neighbours are in, as far as its quota lets them. In the end every shard has its
exact number of rows: what is above a quota, and the documents without links, fill the gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from meterflow.llm.components import cut_lineage

SHARDS = 40
#: Rounds of moves at most; a round without a move ends them.
MAX_ROUNDS = 8
#: Counted beside the text's bytes, for a row's other columns.
ROW_BYTES = 16
_NUMBERING_PARTS = 1024


def _numbered(rows: DataFrame, by: str, name: str) -> DataFrame:
    """Add gapless numbers from 0 for every value of ``by`` (few values), without gathering the rows of one."""
    parted = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(_NUMBERING_PARTS)))
    earlier = Window.partitionBy(by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parted.groupBy(by, "part").count().select(by, "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(by, "part").orderBy("row"))
    return (parted.withColumn("place", place).join(before, [by, "part"])
            .withColumn(name, F.col("before") + F.col("place") - 1).drop("part", "place", "before"))


def _looked_up(values: list[int], index: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col(index) + 1)


def _per_shard(rows: DataFrame, column: str, value: Column, shards: int) -> list:
    """One total a shard, read by the driver."""
    found = {r[0]: r[1] for r in rows.groupBy(column).agg(value).collect()}
    return [int(found.get(s) or 0) for s in range(shards)]


def _fraction(*columns: str | Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_000)) / 1_000_000


def _propagate(linked: DataFrame, quotas: list[int]) -> DataFrame:
    """Move the linked rows (row, group, shard) until no more can move or MAX_ROUNDS are over."""
    for round_ in range(MAX_ROUNDS):
        free = [max(q - n, 0) for q, n in zip(quotas, _per_shard(linked, "shard", F.count("*"), len(quotas)))]
        parts = linked.groupBy("group", "shard").agg(F.count("*").alias("size"))
        rank = F.struct("size", F.xxhash64("group", "shard"))
        home = parts.where(_looked_up(free, "shard") > 0).groupBy("group").agg(
            F.max_by("shard", rank).alias("home"), F.max(rank).alias("rank"))
        wishes = cut_lineage(
            parts.join(home, "group").where((F.col("shard") != F.col("home")) & (rank < F.col("rank")))
            .select("group", "shard", "home", "size"))
        wanted = _per_shard(wishes, "home", F.sum("size"), len(quotas))
        if not any(wanted):
            break
        room = _looked_up([min(1_000_000, 1_000_000 * f // max(w, 1)) for f, w in zip(free, wanted)], "home") / 1_000_000
        # A small group moves or stays as a whole; of one that needs much of the room, a share of the rows moves.
        whole = F.col("size") * 16 <= _looked_up(free, "home")
        moves = F.when(whole, _fraction("group", F.lit(round_))).otherwise(_fraction("row", F.lit(round_))) < room
        linked = cut_lineage(linked.join(wishes, ["group", "shard"], "left").select(
            "row", "group", F.when(F.col("home").isNotNull() & moves, F.col("home")).otherwise(F.col("shard")).alias("shard")))
    return linked


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``size``, ``text_crc32``, ``shard`` and ``slot``, gapless in it.

    Rows with equal texts are linked; a null text counts as an empty one. The shards' row counts differ
    by one at most. Repeated rows and null ids are rows like others. Only numbers move between
    tasks, never texts, and the driver reads one total a shard.
    """
    text = F.coalesce("text", F.lit(""))
    sized = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")))
    rows = sized.count()
    quotas = [rows // shards + (s < rows % shards) for s in range(shards)]
    groups = sized.groupBy("group", "size").count().where("count > 1").select("group", "size")
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")
    linked = _propagate(cut_lineage(sized.join(groups, ["group", "size"]).select("row", "group", start)), quotas)
    kept = cut_lineage(_numbered(linked, "shard", "number").where(F.col("number") < _looked_up(quotas, "shard")).select("row", "shard"))
    gaps = [q - n for q, n in zip(quotas, _per_shard(kept, "shard", F.count("*"), shards))]
    ends = [sum(gaps[: s + 1]) for s in range(shards)]
    others = _numbered(sized.join(kept, "row", "left_anti").select("row", F.lit(0).alias("all")), "all", "number")
    dealt = others.select("row", F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("number"))).alias("shard"))
    placed = _numbered(cut_lineage(kept.union(dealt)), "shard", "slot")
    return sized.join(placed, "row").select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of equal row counts that keep equal texts together."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
