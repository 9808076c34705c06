"""Link all vectors whose cosine similarity reaches a threshold.

1. Equal vectors collapse to a class, so copies cost one row each from here on.
2. Random rotations deal the classes into buckets: a rotated vector goes by its largest
   component.  Similar vectors often share a bucket, others seldom.  There are so many tables of
   buckets that a pair at the threshold misses all of them with probability ``miss`` at most.
3. Within a bucket, binary codes decide which pairs need their exact cosine.  A vector's code
   holds the signs of its rotated components, and its correction factor is the inner product
   of the code with the vector itself.  Code times other vector over factor is an unbiased
   estimate of the cosine; a pair is dropped if that lies below the confidence bound of the
   threshold.
4. A bucket returns one row per linked vector, not one per pair: how many links it has and the
   first vector of its group.  A pair counts in the first table where it meets.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import stored
from ledgerline.llm.text_arrays import list_array
from ledgerline.sources.tables import read_table

BUCKET = 1_024  # vectors per bucket to aim for
BLOCK = 4_096  # a larger bucket is split into blocks, compared two at a time
SIGMAS = 5.0  # width of the confidence bound
SLAB = 1 << 16
JOB = "similar_vectors"


def rotation(width: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng([seed, width]).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def meeting_chance(width: int, cosine: float) -> float:
    """How often two vectors with this cosine have the same largest rotated component."""
    rng = np.random.default_rng(width)
    met, tries = 0, 0
    while tries < 16_384:
        x, y = rng.normal(size=(2, 1_024, width))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(1, keepdims=True) * x
        y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-300)
        met += (_largest(x) == _largest(cosine * x + (1 - cosine ** 2) ** 0.5 * y)).sum()
        tries += len(x)
    return met / tries


def _largest(x: np.ndarray) -> np.ndarray:
    """Number of the component farthest from zero; negative ones count apart."""
    at = np.abs(x).argmax(1)
    return 2 * at + (x[np.arange(len(x)), at] < 0)


def unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors of length one, short ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    out /= np.abs(out).max(1, initial=1e-320, keepdims=True)  # keeps squares in range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def binary_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of rotated unit vectors, and their correction factors."""
    return np.packbits(rotated >= 0, axis=1), np.abs(rotated).sum(1) / rotated.shape[1] ** 0.5


def likely_pairs(codes: np.ndarray, factors: np.ndarray, others: np.ndarray, cosine: float
                 ) -> np.ndarray:
    """Which pairs of a coded and a rotated vector may reach ``cosine``."""
    width = others.shape[1]
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    estimate = (signs @ others.T.astype(np.float32)) / (factors * width ** 0.5)[:, None]
    error = np.sqrt(np.maximum(1 - factors ** 2, 0) * (1 - cosine ** 2) / max(width - 1, 1)) / factors
    return estimate >= (cosine - SIGMAS * error - 1e-5)[:, None]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give everything that the links ``(a, b)`` connect its smallest label."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        root = np.arange(len(labels))
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
        labels = root[labels]


def _bucketed(width: int, tables: int, digits: int):
    spins = [rotation(width, i + 1) for i in range(tables * digits)]
    coding = rotation(width, 0)

    def run(batches):
        for batch in batches:
            x = unit_vectors(batch.column("embedding"), width)
            keys = np.zeros((len(x), tables), np.int64)
            for table in range(tables):
                keys[:, table] = table
                for spin in spins[table * digits:(table + 1) * digits]:
                    keys[:, table] = keys[:, table] * 2 * width + _largest(x @ spin)
            codes, factors = binary_codes(x @ coding)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(factors), list_array(pa.array(keys.reshape(-1)), np.full(len(x), tables))],
                names=[*batch.schema.names, "code", "factor", "buckets"])
    return run


def _linked(width: int, cosine: float):
    coding = rotation(width, 0)

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("id").combine_chunks()
        n = block.num_rows
        column = {c: block[c].combine_chunks() for c in block.column_names}
        x = unit_vectors(column["embedding"], width)
        rotated = x @ coding
        codes = np.frombuffer(b"".join(column["code"].to_pylist()), np.uint8).reshape(n, -1)
        factors, copies = column["factor"].to_numpy(), column["copies"].to_numpy()
        buckets = column["buckets"].flatten().to_numpy().reshape(n, -1)
        table = column["at"][0].as_py()
        part, first, second = (column[c].to_numpy() for c in ("part", "first", "second"))
        across = first[0] != second[0]
        links, labels = np.zeros(n, np.int64), np.arange(n)
        rows = max(SLAB * 16 // n, 1)
        for at in range(0, n, rows):
            likely = likely_pairs(codes[at:at + rows], factors[at:at + rows], rotated[at:], cosine)
            a, b = np.nonzero(np.triu(likely, 1))
            a, b = a + at, b + at
            if across:
                a, b = a[part[a] != part[b]], b[part[a] != part[b]]
            for cut in range(0, len(a), SLAB):
                i, j = a[cut:cut + SLAB], b[cut:cut + SLAB]
                new = ~(buckets[i, :table] == buckets[j, :table]).any(1)
                i, j = i[new], j[new]
                near = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
                i, j = i[near], j[near]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                labels = merge_labels(labels, i, j)
        found = np.flatnonzero(links)
        ids = column["id"].to_numpy()
        return pa.table({"id": ids[found], "links": links[found], "head": ids[labels[found]]})
    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, miss: float = 0.001) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``cosine``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Every reported
    link is checked in double precision; a pair right at the threshold is missed with
    probability ``miss``, a closer one far less often.  Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable) and ``kept`` (whether that is the row's own).  A vector that is null,
    all zeros or holds a null or non-finite component is linked with nothing, nor is a row
    without an id, whose component is null and which is kept.  A shorter vector counts as filled
    up with zeros.  Rows that repeat an id are separate vectors whose links are added up.
    """
    usable = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.when(usable, F.col("embedding")).alias("embedding"))
    classes = stored(rows.where("embedding is not null").groupBy("embedding")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), JOB)
    count, width = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = width or 1
    digits = max(ceil(log(max(count, 1) / BUCKET) / log(2 * width)), 1) if width > 1 else 1
    chance = min(meeting_chance(width, cosine) ** digits, 1 - 1e-9)
    tables = max(ceil(log(miss) / log(1 - chance)), 1)

    kind = classes.schema["embedding"].dataType.simpleString()
    coded = stored(classes.mapInArrow(
        _bucketed(width, tables, digits),
        f"embedding {kind}, id long, copies long, code binary, factor double, buckets array<long>"),
        JOB)
    sizes = coded.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    large = stored(sizes.where(F.col("count") > BLOCK)
                   .select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")), JOB)
    placed = (coded.select("*", F.posexplode("buckets").alias("at", "bucket"))
              .join(large, "bucket", "left").na.fill(1, ["parts"])
              .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("first", F.least("part", "other"))
              .withColumn("second", F.greatest("part", "other")))
    links = stored(placed.groupBy("bucket", "first", "second")
                   .applyInArrow(_linked(width, cosine), "id long, links long, head long"), JOB)
    reached = connected_components(links.select(F.col("id").alias("a"), F.col("head").alias("b")))
    found = stored(
        classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(reached, "id", "left")
        .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id")), JOB)
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(found, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all vectors with a cosine similarity of at least 0.9."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
