"""Language of every word in a text by a linear-chain conditional random field.

A word's features are itself (the lexicon), its first and last two to four bytes and its byte
trigrams.  Learned transitions make neighbouring words agree, yet let the language change inside
a text.  Forward-backward gives each word's probability of each language; a document gets the
language with the highest mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.quality import fold
from ledgerline.llm.storage import stored
from ledgerline.llm.text_arrays import (
    BYTE_CODES, LOWER_ASCII, RunHashes, mix, ragged, slices, text_buffer, word_spans,
)
from ledgerline.sources.tables import read_table

WEIGHTS = 1 << 16
SLICE = 8 << 20
_value = np.arange(256)
NOT_LETTER = ~(((_value | 32) >= 97) & ((_value | 32) <= 122) | (_value >= 128))


class WordFeatures:
    """The words of a run of texts: each different word's features, and the order of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = LOWER_ASCII[data]
        starts, ends, self.edges = word_spans(data, offsets, NOT_LETTER)
        hashes = RunHashes(BYTE_CODES[data])
        _, first, self.word = np.unique(hashes.of(starts, ends), return_index=True,
                                        return_inverse=True)
        starts, ends = starts[first], ends[first]
        affixes = [hashes.of(starts, ends)]
        for n in (2, 3, 4):
            affixes.append(mix(hashes.of(starts, np.minimum(starts + n, ends)) + np.uint64(n)))
            affixes.append(mix(hashes.of(np.maximum(ends - n, starts), ends) - np.uint64(n)))
        trigrams = np.maximum(ends - starts - 2, 0)
        at = ragged(starts, trigrams)
        inner = hashes.of(at, at + 3)
        self.counts = trigrams + len(affixes)
        self.begins = np.cumsum(self.counts) - self.counts
        found = np.empty(int(self.counts.sum()), np.uint64)
        for i, values in enumerate(affixes):
            found[self.begins + i] = values
        found[ragged(self.begins + len(affixes), trigrams)] = inner
        self.features = (found % np.uint64(WEIGHTS)).astype(np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score of each language for each different word."""
        if not len(self.counts):
            return np.zeros((0, weights.shape[1]))
        return np.add.reduceat(weights[self.features], self.begins, axis=0)


def forward_backward(scores: np.ndarray, edges: np.ndarray, transitions: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected number of each transition.

    ``scores`` has a row per word; ``edges`` cuts the rows into sequences, which advance side by
    side, the longest first.
    """
    potential = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(transitions)
    lengths = np.diff(edges)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = edges[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), "left")
    forward = np.empty_like(potential)
    state = None
    for t in range(longest):
        at = begins[:running[t]] + t
        state = potential[at] if t == 0 else (state[:len(at)] @ step) * potential[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    marginal, expected = np.empty_like(potential), np.zeros_like(step)
    state = np.ones((len(lengths), step.shape[0]))
    for t in range(longest - 1, -1, -1):
        at = begins[:running[t]] + t
        if t + 1 < longest:
            n = running[t + 1]
            ahead = potential[at[:n] + 1] * state[:n]
            pair = forward[at[:n]].T @ (ahead / ((forward[at[:n]] @ step) * ahead).sum(
                1, keepdims=True))
            expected += pair * step
            ahead = ahead @ step.T
            state[:n] = ahead / ahead.sum(1, keepdims=True)
        both = forward[at] * state[:len(at)]
        marginal[at] = both / both.sum(1, keepdims=True)
    return marginal, expected


def word_probabilities(scores: np.ndarray, edges: np.ndarray, transitions: np.ndarray,
                       piece: int = 1024, overlap: int = 64) -> np.ndarray:
    """Label probabilities of every word, with long texts cut into pieces that advance together.

    Each piece also sees ``overlap`` words on both sides.  A word's influence fades with every
    step, so at that distance the cut no longer shows.
    """
    pieces = -(-np.diff(edges) // piece)
    text = np.repeat(np.arange(len(pieces)), pieces)
    begin = edges[text] + piece * ragged(np.zeros(len(pieces), np.int64), pieces)
    end = np.minimum(begin + piece, edges[text + 1])
    first = np.maximum(begin - overlap, edges[text])
    sizes = np.minimum(end + overlap, edges[text + 1]) - first
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    found, _ = forward_backward(scores[ragged(first, sizes)], cuts, transitions)
    return found[ragged(cuts[:-1] + begin - first, end - begin)]


def train(data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, n_labels: int,
          rounds: int = 25, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions to texts whose words all have the text's label.

    The texts are joined end to end and cut into equal sequences, so that languages change
    within a sequence.  Each round takes one step along the gradient of the likelihood, scaled
    by the sum of squared gradients.
    """
    words = WordFeatures(data, offsets)
    truth = np.repeat(labels, np.diff(words.edges))
    total = len(truth)
    weights, transitions = np.zeros((WEIGHTS, n_labels)), np.zeros((n_labels, n_labels))
    if not total:
        return weights, transitions
    edges = np.linspace(0, total, min(512, total) + 1).astype(np.int64)
    inside = np.ones(total, bool)
    inside[edges[:-1]] = False
    seen = np.zeros_like(transitions)
    np.add.at(seen, (truth[:-1][inside[1:]], truth[1:][inside[1:]]), 1)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    squares, squares_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(rounds):
        found, expected = forward_backward(words.scores(weights)[words.word], edges, transitions)
        off = -found
        off[np.arange(total), truth] += 1
        slope = np.stack([
            np.bincount(words.features,
                        np.bincount(words.word, off[:, k], len(words.counts))[owner], WEIGHTS)
            for k in range(n_labels)], 1) / total - 1e-7 * weights
        squares += slope ** 2
        weights += rate * slope / np.sqrt(squares)
        slope = (seen - expected) / total
        squares_t += slope ** 2
        transitions += rate * slope / np.sqrt(squares_t)
    return weights, transitions


def identify_languages(documents: DataFrame, labelled: DataFrame, per_language: int = 250
                       ) -> DataFrame:
    """Give every document's ``doc_id`` its most likely language and that language's ``score``.

    ``labelled`` needs ``text`` and ``lang``; rows with a null are ignored.  At most
    ``per_language`` different whole texts of each language, chosen by a hash of the text, are
    learned from; this bounds the training data.  ``lang_pred`` is a learned language, or ``und`` with
    score 0 if the text is null or has no letter, or if there was nothing to learn from.  Only
    the text enters a prediction.  Rows come back as often as they come in.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    # a first cut by hash keeps the ranking below small, however large a language is; copies of
    # a text share its draw, so only different texts count
    sizes = stored(known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")),
                   "language")
    few = known.join(sizes, "lang").where(
        draw * F.col("n") <= 2 * per_language * (1 << 20)).select("text", "lang").distinct()
    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    sample = few.withColumn("place", first).where(F.col("place") <= per_language)
    table = sample.select("text", "lang").orderBy(F.xxhash64("text"), "text", "lang").toArrow()
    languages, labels = np.unique(np.array(table["lang"].to_pylist(), object).astype(str),
                                  return_inverse=True)
    texts = pa.chunked_array(table["text"].chunks, pa.string()).combine_chunks()
    weights, transitions = train(*text_buffer(texts), labels, max(len(languages), 1))
    weights = weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches, size=SLICE):
            words = WordFeatures(data, offsets)
            sizes = np.diff(words.edges)
            has = np.flatnonzero((sizes > 0) & batch.column("has_letter").to_numpy(False)
                                 & (len(languages) > 0))
            names, score = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            if len(has):
                found = word_probabilities(words.scores(weights)[words.word], words.edges,
                                           transitions)
                sums = np.concatenate([np.zeros((1, len(languages))), np.cumsum(found, 0)])
                mean = (sums[words.edges[has + 1]] - sums[words.edges[has]]) / sizes[has, None]
                names[has] = languages[mean.argmax(1)]
                score[has] = np.clip(mean.max(1), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return documents.select(F.col("doc_id").cast("long"), "text", letter).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the labels is held out."""
    documents = read_table(spark, tables_dir, "documents")
    found = identify_languages(documents, documents.where(fold(3) != 1))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")
