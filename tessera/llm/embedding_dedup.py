"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector is rotated at random and kept as one sign bit per dimension, with a
correction factor: the inner product of the vector with its own code. From
these, the inner product of two vectors is estimated without bias, with a known
bound on the error. Only vectors with a partner that the bound can't rule out
are fetched in full and compared exactly.

Pairs are looked for in buckets of vectors that agree on some bits of a
rotation. The number of tables of buckets follows from the number of vectors
and the wanted recall. A bucket of any size is cut into blocks that are compared
block by block, and a pair that meets in several tables counts in the first.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import stored

RECALL = 0.98  # of pairs exactly at the threshold; closer pairs are found more surely
BUCKET_ROWS = 32
BLOCK_ROWS = 1024
LOT_ROWS = 20_000
BOUND_WIDTH = 3.0


@lru_cache(maxsize=64)
def rotation(dim: int, number: int) -> np.ndarray:
    """A random rotation of `dim` dimensions; number 0 makes the codes, the others make buckets."""
    basis, signs = np.linalg.qr(np.random.default_rng([number, dim]).normal(size=(dim, dim)))
    return basis * np.sign(np.diag(signs))


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length in double precision, scaled to length 1, padded to 64 dimensions or more."""
    rows = np.stack([np.asarray(v, float) for v in vectors])
    rows = np.pad(rows, ((0, 0), (0, max(0, 64 - rows.shape[1]))))
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One key for each vector and table: `bits` signs of a rotated vector."""
    dim = units.shape[1]
    per_rotation = max(1, dim // bits)
    turned = np.concatenate([units @ rotation(dim, 1 + k) for k in range(-(-tables // per_rotation))], axis=1)
    starts = [dim * (t // per_rotation) + bits * (t % per_rotation) for t in range(tables)]
    powers = 1 << np.arange(bits, dtype=np.int64)
    return np.stack([(turned[:, s:s + bits] > 0) @ powers for s in starts], axis=1)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sign codes, correction factors, and each vector in 8 bits per dimension with its scale."""
    turned = units @ rotation(units.shape[1], 0)
    factor = np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1])
    scale = np.abs(turned).max(axis=1) / 127
    return np.packbits(turned > 0, axis=1), factor, np.round(turned / scale[:, None]).astype(np.int8), scale


def upper_bounds(codes: np.ndarray, factor: np.ndarray, levels: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """For all pairs, what the inner product can be at most: the estimate plus its error bound."""
    dim = levels.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    estimate = signs @ (levels * scale[:, None]).astype(np.float32).T / (math.sqrt(dim) * factor[:, None])
    error = BOUND_WIDTH * np.sqrt((1 - np.minimum(factor, 1) ** 2) / (dim - 1)) / factor + 0.01
    bound = estimate + error[:, None]
    return np.minimum(bound, bound.T)


def _cells(rows: pd.DataFrame):
    """The rows of each cell with more than one row, and which pairs belong to the cell."""
    rows = rows.sort_values(["cell", "vec_id"], kind="stable", ignore_index=True)
    cell = rows["cell"].to_numpy()
    starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
    for start, end in zip(starts, np.append(starts[1:], len(cell)), strict=True):
        if end - start > 1:
            part = rows.iloc[start:end]
            side = part["side"].to_numpy()
            # A cell of two different blocks holds only the pairs across them.
            pairs = side[:, None] != side if side.min() != side.max() else ~np.eye(end - start, dtype=bool)
            yield part, pairs


def _possible(threshold: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [rows.iloc[:0]]
        for part, pairs in _cells(rows):
            codes, levels = (np.stack([np.frombuffer(v, kind) for v in part[c]]) for c, kind in (("code", np.uint8), ("levels", np.int8)))
            bound = upper_bounds(codes, part["factor"].to_numpy(), levels, part["scale"].to_numpy())
            found.append(part[((bound >= threshold) & pairs).any(axis=1)])
        return pd.concat(found)[["vec_id", "place", "cell", "side"]]
    return run


def _exact(threshold: float, bits: int, tables: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for part, pairs in _cells(rows):
            units, ids = unit_vectors(part["embedding"]), part["vec_id"].to_numpy()
            linked = (units @ units.T >= threshold) & pairs
            if not linked.any():
                continue
            low = ids.copy()
            while True:
                lower = np.minimum(low, np.where(linked, low, low.max()).min(axis=1))
                if (lower == low).all():
                    break
                low = lower
            keys = bucket_keys(units, bits, tables)
            for table in range(int(part["place"].iloc[0])):
                linked &= keys[:, None, table] != keys[:, table]
            out.append(pd.DataFrame({"vec_id": ids, "n_links": linked @ part["copies"].to_numpy(), "low": low}))
        return pd.concat(out) if out else pd.DataFrame({"vec_id": [], "n_links": [], "low": []}, dtype="int64")
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vec_id.

    Two vectors link if their cosine, in double precision, is `threshold` or
    more. `component_id` is the smallest vec_id reachable by links, and `kept`
    marks the vector that has it. No false link is reported; of the pairs
    exactly at the threshold, at least about `recall` are found. Vectors that
    are null, empty, zero, or hold a null or non-finite component link with
    nothing, and neither do vectors of different lengths. Rows without a vec_id
    are left out, and a repeated vec_id counts once, with the smallest of its
    vectors. Other columns are ignored.
    """
    rows = stored(vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.col("embedding").cast("array<double>")).alias("embedding")), "vectors")
    # -0.0 and 0.0 are the same component.
    usable = rows.where("exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and abs(x) < double('infinity'))").select(
        "vec_id", F.transform("embedding", lambda x: x + F.lit(0.0)).alias("embedding"))
    classes = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    n_vectors = max(1, classes.count())
    bits = min(40, max(4, round(math.log2(n_vectors / BUCKET_ROWS)) if n_vectors > BUCKET_ROWS else 4))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(1 - recall) / math.log(1 - agree))
    lots = math.ceil(n_vectors * tables / LOT_ROWS)

    def codes(batches):
        for batch in batches:
            for _, part in batch.groupby(batch["embedding"].map(len)):
                units = unit_vectors(part["embedding"])
                code, factor, levels, scale = encode(units)
                yield pd.DataFrame({"vec_id": part["first"].to_numpy(), "dim": np.int32(len(part["embedding"].iloc[0])),
                                    "keys": list(bucket_keys(units, bits, tables)), "code": [c.tobytes() for c in code],
                                    "factor": factor, "levels": [v.tobytes() for v in levels], "scale": scale})
    coded = stored(classes.mapInPandas(codes, "vec_id long, dim int, keys array<long>, code binary, factor double, levels binary, scale double"), "vector-codes")
    placed = coded.select("vec_id", "dim", F.posexplode("keys").alias("place", "key"))
    sizes = placed.groupBy("dim", "place", "key").agg(F.count("*").alias("rows")).where("rows > 1")
    # Blocks of a large bucket meet in one cell for each pair of blocks.
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    sided = placed.join(sizes, ["dim", "place", "key"]).withColumn("side", F.pmod(F.xxhash64("vec_id"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
    cells = sided.select("vec_id", "place", "side", F.xxhash64("dim", "place", "key", F.least("side", "other"), F.greatest("side", "other")).alias("cell"))
    lot = F.pmod("cell", F.lit(lots))
    possible = stored(cells.join(coded.drop("keys", "dim"), "vec_id").groupBy(lot).applyInPandas(
        _possible(threshold), "vec_id long, place int, cell long, side int"), "vector-cells")
    compared = stored(possible.join(classes.withColumnRenamed("first", "vec_id"), "vec_id").groupBy(lot).applyInPandas(
        _exact(threshold, bits, tables), "vec_id long, n_links long, low long"), "vector-links")

    links = compared.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(compared, "vec_id", "low")
    heads = classes.join(links, classes["first"] == links["vec_id"], "left").join(groups, classes["first"] == groups["id"], "left").select(
        "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    members = usable.join(heads, "embedding").select("vec_id", "n_links", "component_id")
    return rows.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
