"""Byte-bounded shards by extendible hashing.

A shard is a prefix of hash bits. All documents start under the empty prefix,
and only a prefix that holds too many bytes is split on its next bit. Growing
data therefore splits the shards that overflow and leaves the others alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.config import fresh_dir
from logsieve.llm.common import documents, written

HASH_BITS = 62
SHARD_BYTES = 32 * 2**20


def _prefix(bits: int) -> Column:
    return F.shiftright("hash", HASH_BITS - bits)


def _split(sizes: dict[int, int], depth: int, last: int, prefix: int, limit: int, out: list) -> None:
    """Add the shards below ``prefix`` to ``out``, splitting on one more bit
    while one is too large and ``sizes``, known at depth ``last``, allow it."""
    width = last - depth
    size = sum(n for cell, n in sizes.items() if cell >> width == prefix)
    if size <= limit or depth == last:
        if size:
            out.append((prefix, depth, size))
        return
    for bit in (0, 1):
        half = {c: n for c, n in sizes.items() if c >> (width - 1) == 2 * prefix + bit}
        _split(half, depth + 1, last, 2 * prefix + bit, limit, out)


def build_directory(rows: DataFrame, limit: int) -> pd.DataFrame:
    """Shards as ``prefix``, ``depth`` and ``bytes``, in hash order.

    ``rows`` has ``hash`` and ``n_bytes``. Each pass measures the oversized
    prefixes some bits deeper, about as many as they still need, so the driver
    sees a few sizes per shard. A shard stays too large only when one hash value
    alone exceeds ``limit``.
    """
    done, wide = [], [(0, 0, rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0])]
    while wide:
        depth, most = wide[0][1], max(size for _, _, size in wide)
        if most <= limit or depth == HASH_BITS:
            done += wide
            break
        last = min(HASH_BITS, depth + max(1, min(12, int(most // limit).bit_length())))
        inside = rows if depth == 0 else rows.join(
            F.broadcast(rows.sparkSession.createDataFrame([(p,) for p, _, _ in wide], "wide long")),
            _prefix(depth) == F.col("wide"),
            "left_semi",
        )
        cells: dict[int, dict[int, int]] = {}
        for cell, size in inside.groupBy(_prefix(last)).agg(F.sum("n_bytes")).collect():
            cells.setdefault(cell >> (last - depth), {})[cell] = size
        found: list = []
        for prefix, sizes in cells.items():
            _split(sizes, depth, last, prefix, limit, found)
        wide = [s for s in found if s[2] > limit and s[1] == last]
        done += [s for s in found if not (s[2] > limit and s[1] == last)]
    table = pd.DataFrame(done, columns=["prefix", "depth", "bytes"], dtype="int64")
    table["first"] = table["prefix"].to_numpy() << (HASH_BITS - table["depth"].to_numpy())
    return table.sort_values("first", ignore_index=True)


def shard_documents(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` plus ``shard_id`` (its hash bits as text), ``n_bytes`` (UTF-8 bytes
    of the text) and ``shard_bytes``.

    Every shard holds at most ``max_bytes``, except that a longer document has
    a shard of its own. Rows repeated so often that they overflow a shard
    together are dealt to numbered pages of it. Null texts have 0 bytes; null
    ids are hashed like others. An input column of one of the new names is
    replaced.
    """
    # The row travels as one column, so that no name of its columns can clash.
    new = ("shard_id", "n_bytes", "shard_bytes")
    kept = [docs[f"`{c}`"] for c in docs.columns if c not in new]
    row = docs.select(
        F.struct(*kept).alias("row"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash"),
    )
    narrow = written(row.select("hash", "n_bytes"), "shard-sizes")
    directory = build_directory(narrow, max_bytes)
    first, sizes = directory["first"].to_numpy(), directory["bytes"].to_numpy()
    names = np.array([format(p, f"0{d}b") if d else "-" for p, d in zip(directory["prefix"], directory["depth"])], object)

    @F.pandas_udf("shard_id string, shard_bytes long")
    def look_up(hashes: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(first, hashes.to_numpy(), side="right") - 1
        return pd.DataFrame({"shard_id": names[at], "shard_bytes": sizes[at]})

    placed = row.withColumn("shard", look_up("hash")).withColumns(
        {"shard_id": F.col("shard.shard_id"), "shard_bytes": F.col("shard.shard_bytes")}
    )
    full = directory[(directory["depth"] == HASH_BITS) & (directory["bytes"] > max_bytes)]
    if len(full):
        over = F.col("shard_id").isin([format(p, f"0{HASH_BITS}b") for p in full["prefix"]])
        each = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest("n_bytes", F.lit(1))))
        page = F.floor((F.row_number().over(Window.partitionBy("hash").orderBy("hash")) - 1) / each)
        paged = placed.where(over).withColumn("page", page).withColumn(
            "shard_bytes", F.sum("n_bytes").over(Window.partitionBy("hash", "page"))
        )
        paged = paged.withColumn("shard_id", F.concat_ws("-", "shard_id", F.col("page").cast("string"))).drop("page")
        placed = placed.where(~over).unionByName(paged)
    return placed.select("row.*", "n_bytes", "shard_id", "shard_bytes")


def write_shards(docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write each shard as one folder ``shard_id=...`` below ``folder`` and read
    the whole set back."""
    placed = shard_documents(docs, max_bytes)
    placed.repartition("shard_id").write.partitionBy("shard_id").parquet(folder)
    kind = placed.select(*[f"`{c}`" for c in placed.columns if c != "shard_id"], "shard_id").schema
    return docs.sparkSession.read.schema(kind).parquet(folder)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus written in shards of at most 32 MiB of text."""
    shards = write_shards(documents(spark, tables_dir), fresh_dir(spark, "shards"))
    return shards.select("doc_id", "shard_id", "n_bytes", "shard_bytes")
