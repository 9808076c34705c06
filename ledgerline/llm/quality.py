"""Text quality by nearest-neighbour voting in a latent-semantic space.

Quality shows in how a text is written, not in its language, so its terms are word shapes:
letters, capitals, digits and each punctuation mark, with runs of one kind shortened, alone and
in pairs, and words that repeat shortly after each other.  A bounded sample of labelled texts
gives the latent space (a truncated singular value decomposition) and the voters.  Every
document is compared with all voters, in blocks, by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm.storage import stored
from ledgerline.llm.text_arrays import RunHashes, list_array, mix, slices, word_codes, word_spans
from ledgerline.sources.tables import read_table

TERMS = 1024
RANK = 48
NEIGHBOURS = 25
THRESHOLD = 0.3

_kinds = np.arange(256)
_kinds[ord("a"):ord("z") + 1] = _kinds[128:] = ord("a")
_kinds[ord("A"):ord("Z") + 1] = ord("A")
_kinds[ord("0"):ord("9") + 1] = ord("0")
KIND = _kinds.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)


def term_frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped counts of shape terms, one row of ``TERMS`` numbers per text."""
    rows = len(offsets) - 1
    starts, ends, firsts = word_spans(data, offsets)
    if not len(starts):
        return np.zeros((rows, TERMS), np.float32)
    kinds = KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[starts] = True
    place = np.concatenate([[0], np.cumsum(new)])
    shape = RunHashes(kinds[new]).of(place[starts], place[ends])
    word = word_codes(data, starts, ends)
    row = np.repeat(np.arange(rows), np.diff(firsts))
    terms = [shape]
    owners = [row]
    together = row[1:] == row[:-1]
    terms.append(mix(shape[:-1] * np.uint64(3) + shape[1:])[together])
    owners.append(row[1:][together])
    for gap in (1, 2, 3):
        again = (word[gap:] == word[:-gap]) & (row[gap:] == row[:-gap])
        terms.append(np.full(again.sum(), mix(np.array([gap], np.uint64))[0]))
        owners.append(row[gap:][again])
    cell = np.concatenate(owners) * TERMS + (np.concatenate(terms) % np.uint64(TERMS)).astype(int)
    counts = np.bincount(cell, minlength=rows * TERMS).reshape(rows, TERMS)
    share = counts / np.maximum(np.diff(firsts), 1)[:, None]
    return np.sqrt(share).astype(np.float32)


class LatentSpace:
    """Weights terms by rarity and projects them onto the leading singular directions."""

    def __init__(self, frequencies: np.ndarray, rank: int = RANK):
        used = (frequencies > 0).sum(0)
        self.weights = np.log((1 + len(frequencies)) / (1 + used)).astype(np.float32) + 1
        weighted = frequencies * self.weights
        _, vectors = np.linalg.eigh(weighted.T @ weighted)
        self.directions = vectors[:, ::-1][:, :rank].astype(np.float32)

    def vectors(self, frequencies: np.ndarray) -> np.ndarray:
        found = (frequencies * self.weights) @ self.directions
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def vote(vectors: np.ndarray, voters: np.ndarray, labels: np.ndarray, neighbours: int,
         prior: float) -> np.ndarray:
    """Mean label of the nearest voters, weighted by similarity, for each vector."""
    if not len(voters):
        return np.full(len(vectors), prior)
    neighbours = min(neighbours, len(voters))
    similar = vectors @ voters.T
    nearest = np.argpartition(-similar, neighbours - 1, axis=1)[:, :neighbours]
    weight = np.maximum(np.take_along_axis(similar, nearest, 1), 0).astype(float) ** 4
    return ((weight * labels[nearest]).sum(1) + 1e-3 * prior) / (weight.sum(1) + 1e-3)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in slices(batches):
        found = term_frequencies(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), list_array(pa.array(found.reshape(-1)),
                                               np.full(len(found), TERMS))],
            names=["label", "terms"])


def score_quality(documents: DataFrame, labels: DataFrame, per_label: int = 2000,
                  neighbours: int = NEIGHBOURS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Give every document's ``doc_id`` and ``text`` a ``score`` from 0 to 1, higher is better.

    ``labels`` needs ``doc_id`` and ``label`` (0 or 1; others are ignored) for documents in the
    same collection.  At most ``per_label`` documents of each label vote, drawn by a hash of
    their id; this bounds what the driver and each task hold.  Only texts enter a score.  A null
    or empty text resembles no voter and gets the share of label 1 among the voters; without
    voters that is 1.  Rows come back as often as they come in, with the columns in ``carry``.
    """
    drawn = None
    for label in (0, 1):
        part = (labels.where((F.col("label") == label) & F.col("doc_id").isNotNull())
                .select(F.col("doc_id").cast("long").alias("voter"), F.col("label").cast("int"))
                .orderBy(F.xxhash64("voter"), "voter").limit(per_label))
        drawn = part if drawn is None else drawn.union(part)
    # written, so that Spark knows how few they are and leaves the texts where they lie
    drawn = stored(drawn, "quality")
    sample = (documents.join(drawn, F.col("doc_id") == F.col("voter"))
              .where("text is not null").select("label", "text"))
    table = sample.mapInArrow(_frequencies, "label int, terms array<float>").toArrow()
    labels = table["label"].to_numpy().astype(float)
    terms = np.array(table["terms"].combine_chunks().flatten(), np.float32).reshape(-1, TERMS)
    prior = float(labels.mean()) if len(labels) else 1.0
    space = LatentSpace(terms)
    voters = space.vectors(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            vectors = space.vectors(term_frequencies(data, offsets))
            score = np.concatenate([vote(vectors[i:i + 512], voters, labels, neighbours, prior)
                                    for i in range(0, len(vectors), 512)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.clip(score, 0, 1))],
                names=[*batch.schema.names, "score"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", *carry)
    return rows.mapInArrow(run, StructType([*rows.schema.fields]).add("score", "double"))


def fold(folds: int) -> F.Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_labels(labels: DataFrame) -> DataFrame:
    """The quality labels to learn from: all but the fifth of the ids that is held out."""
    return labels.where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document; a fifth of the labels is held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    scored = score_quality(documents, training_labels(labels))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
