"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

1. One pass over the texts gives each document its set of word shingles as hashes, reduced to
   its size, a 128-bit digest, ``BANDS`` band keys and a signature of one-bit MinHashes.
2. Documents with equal sets collapse to a class, so copies cost one row each from here on.
3. Classes that share a band key form a bucket.  Each bucket's hub is the member that shares
   the most band keys overall: the text that the others were made from, if there is one.
   Members are compared with their hub; this joins a group of n copies with n comparisons.
   A comparison reads the signatures in batches of 64 bits.  After each batch it stops if the
   posterior probability that the pair is similar enough is below ``miss``.  Survivors are
   compared on their full sets.
4. In buckets that still hold several components, members of different components are
   compared if they share a shingle that is rare enough (see ``_pairs_across``).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import stored
from ledgerline.llm.text_arrays import (
    LOWER_ASCII, RunHashes, list_array, mix, ragged, slices, word_codes, word_spans,
)
from ledgerline.sources.tables import read_table

BANDS, ROWS = 24, 5
BATCHES = 3
SETS = ("doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>, "
        + ", ".join(f"bits{i} long" for i in range(BATCHES)))


def shingle_codes(data: np.ndarray, offsets: np.ndarray, shingle: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's distinct shingles, and how many each text has.

    Words are lower-cased in the ASCII range.  A text with fewer than ``shingle`` words has its
    whole word sequence as one shingle; a text without words has none.
    """
    data = LOWER_ASCII[data]
    starts, ends, firsts = word_spans(data, offsets)
    n_words = np.diff(firsts)
    counts = np.where(n_words == 0, 0, np.maximum(n_words - shingle + 1, 1))
    begin = ragged(firsts[:-1], counts)
    length = np.repeat(np.minimum(n_words, shingle), counts)
    codes = RunHashes(word_codes(data, starts, ends)).of(begin, begin + length)
    edges = np.concatenate([[0], np.cumsum(counts)])
    parts = [np.unique(codes[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return (np.concatenate(parts) if parts else codes), np.array([len(p) for p in parts], np.int64)


def _summaries(shingle: int):
    rng = np.random.default_rng(7)
    n_hashes = BANDS * ROWS + 64 * BATCHES
    flips = rng.integers(0, 1 << 32, n_hashes, dtype=np.uint32)
    factors = rng.integers(0, 1 << 31, n_hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            codes, sizes = shingle_codes(data, offsets, shingle)
            full = np.flatnonzero(sizes)
            edges = np.concatenate([[0], np.cumsum(sizes[full])[:-1]]).astype(np.int64)
            rows = len(sizes)
            digests = np.zeros((2, rows), np.uint64)
            least = np.zeros((n_hashes, len(full)), np.uint32)
            if len(full):
                digests[0, full] = np.add.reduceat(codes, edges)
                digests[1, full] = np.add.reduceat(mix(codes), edges)
                short = (codes >> np.uint64(32)).astype(np.uint32)
                work = np.empty_like(short)
                for i in range(n_hashes):
                    np.bitwise_xor(short, flips[i], out=work)
                    np.multiply(work, factors[i], out=work)
                    least[i] = np.minimum.reduceat(work, edges)
            keys = np.zeros((BANDS, len(full)), np.uint64)
            for band in range(BANDS):
                keys[band] = band
                for value in least[band * ROWS:(band + 1) * ROWS]:
                    keys[band] = mix(keys[band] * np.uint64(31) + value)
            ones = (mix(least[BANDS * ROWS:].astype(np.uint64)) >> np.uint64(63)).astype(np.uint8)
            bits = np.zeros((rows, BATCHES), np.int64)
            bits[full] = np.ascontiguousarray(np.packbits(ones.T, axis=1)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, digests.view(np.int64)),
                 list_array(pa.array(keys.T.reshape(-1).view(np.int64)), (sizes > 0) * BANDS),
                 *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(BATCHES))],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands",
                       *(f"bits{i}" for i in range(BATCHES))])
    return run


def _full_sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            codes, sizes = shingle_codes(data, offsets, shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), list_array(pa.array(codes.view(np.int64)), sizes)],
                names=["doc_id", "codes"])
    return run


def most_differences(similarity: float, miss: float) -> list[int]:
    """For 64, 128, ... compared bits, the most differing bits that a pair may show.

    Two sets of similarity s agree in a one-bit MinHash with probability (1 + s) / 2.  Under a
    uniform prior for s, a pair with more differences has a posterior probability below
    ``miss`` of reaching ``similarity``.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    limits = []
    for n in range(64, 64 * BATCHES + 1, 64):
        for differing in range(n + 1):
            weight = comb(n, differing) * ((1 + grid) / 2) ** (n - differing) * (
                (1 - grid) / 2) ** differing
            if weight[grid >= similarity].sum() < miss * weight.sum():
                break
        limits.append(differing - 1)
    return limits


def _may_be_similar(percent: int, miss: float) -> F.Column:
    """The signature test on the columns of two sides ``x`` and ``y``."""
    keep = (100 * F.least("x.n_shingles", "y.n_shingles")
            >= percent * F.greatest("x.n_shingles", "y.n_shingles"))
    differing = F.lit(0)
    for i, limit in enumerate(most_differences(percent / 100, miss)):
        differing = differing + F.bit_count(F.col(f"x.bits{i}").bitwiseXOR(F.col(f"y.bits{i}")))
        keep = keep & (differing <= limit)
    return keep


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    joined = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("codes").alias("x")), "a")
              .join(sets.select(F.col("doc_id").alias("b"), F.col("codes").alias("y")), "b"))
    return (joined.withColumn("common", F.size(F.array_intersect("x", "y")))
            .where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common")))
            .select("a", "b"))


def _pairs_across(parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs from different parts that may be similar enough, by their rarest shingles.

    If two sets are similar enough, the rarest shingle they share stands so early in both, by
    rarity, that enough others can follow.  Texts that were changed away from a common source
    have their own new shingles there, so they do not all meet each other.
    """
    codes = (sets.join(parts.withColumnRenamed("id", "doc_id"), "doc_id")
             .select("doc_id", "part", F.size("codes").alias("n"), F.explode("codes").alias("code")))
    uses = stored(codes.groupBy("code").agg(F.count("*").alias("uses")), "near_duplicates")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("uses", "code"))
    early = stored(codes.join(uses, "code").withColumn("left", F.col("n") - rank + 1)
                   .where((F.col("uses") > 1) & (100 * F.col("left") >= percent * F.col("n"))),
                   "near_duplicates")
    room = F.least("x.left", "y.left")
    return (early.alias("x").join(early.alias("y"), "code")
            .where((F.col("x.part") < F.col("y.part"))
                   & ((100 + percent) * room >= percent * (F.col("x.n") + F.col("y.n"))))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"),
                    F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80,
                    miss: float = 1e-5) -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Two documents are
    linked if their sets of ``shingle``-word runs have a Jaccard similarity of at least
    ``percent`` / 100.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept`` (true for the
    document that has that id).  A null or wordless text is linked with nothing.  Rows that
    repeat a ``doc_id`` count as one document with several texts.  A row without a ``doc_id``
    is kept, with a null component.  ``miss`` bounds the probability that the signature test
    rejects a pair at the threshold.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sets = stored(documents.mapInArrow(_summaries(shingle), SETS), "near_duplicates")
    digest = ["digest_a", "digest_b"]
    classes = stored(sets.where("n_shingles > 0").groupBy(*digest)
                     .agg(F.min("doc_id").alias("class_id")), "near_duplicates")
    heads = sets.join(classes.select(F.col("class_id").alias("doc_id")).distinct(),
                      "doc_id", "left_semi")
    keys = heads.select(F.explode("bands").alias("key"), F.col("doc_id").alias("id"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"),
                    "near_duplicates")
    bits = [f"bits{i}" for i in range(BATCHES)]
    members = stored(
        heads.select(F.explode("bands").alias("key"), F.col("doc_id").alias("id"), "n_shingles",
                     *bits).join(shared, "key"), "near_duplicates")
    weight = stored(members.groupBy("id").agg(F.sum("n").alias("weight")), "near_duplicates")
    hubs = stored(
        members.select("key", "id", "n_shingles", *bits).join(weight, "id").groupBy("key")
        .agg(F.max(F.struct("weight", -F.col("id"), "id", "n_shingles", *bits)).alias("hub"))
        .select("key", "hub.id", "hub.n_shingles", *(f"hub.{b}" for b in bits)),
        "near_duplicates")
    similar = _may_be_similar(percent, miss)
    to_hub = stored(
        members.alias("x").join(hubs.alias("y"), "key")
        .where((F.col("x.id") != F.col("y.id")) & similar)
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct(), "near_duplicates")
    full = stored(documents.join(weight.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                  .mapInArrow(_full_sets(shingle), "doc_id long, codes array<long>"),
                  "near_duplicates")
    links = stored(_confirmed(to_hub, full, percent), "near_duplicates")
    reached = stored(connected_components(links), "near_duplicates")

    placed = stored(members.join(reached, "id", "left")
                    .withColumn("part", F.coalesce("component_id", "id")), "near_duplicates")
    open_keys = stored(placed.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q"))
                       .where("p < q").select("key"), "near_duplicates")
    parts = stored(placed.join(open_keys, "key", "left_semi").select("id", "part").distinct(),
                   "near_duplicates")
    across = stored(_pairs_across(parts, full, percent), "near_duplicates")
    more = stored(_confirmed(across, full, percent), "near_duplicates")
    reached = connected_components(
        links.union(more)).select(F.col("id").alias("class_id"), "component_id")

    # a class head's own component also holds for every document with the same set
    final = stored(classes.join(reached, "class_id", "left")
                   .select(*digest, F.coalesce("component_id", "class_id").alias("component_id")),
                   "near_duplicates")
    component = F.coalesce("component_id", "doc_id")
    return (sets.select("doc_id", "n_shingles", *digest).join(final, digest, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles are at least 85% alike."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)
