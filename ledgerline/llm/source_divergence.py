"""Audit how far the sources of one language differ in the words they use.

Texts are not split into terms directly.  White-space chunks are counted per document first, and
the counts of a task are merged.  A shuffle then brings every chunk to one place, where it is cut
into terms once, however many documents have it.  Its counts are joined to those terms on the spot
and merged again by term.

A term is kept if enough documents have it.  For that a row carries either the ids of its
documents or, from ``min_docs`` ids on, the mark ``many``.  So the sets stay small and the
decision is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text_arrays import list_array, slices
from ledgerline.sources.tables import read_table

# what stands between terms: all ASCII characters but letters
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SLICE = 16 << 20
COUNTS = "lang string, source string, {} string, n long, many boolean, docs array<long>"


def _merged(places: pa.Array, words: pa.Array, row: np.ndarray, word: np.ndarray, n: np.ndarray,
            many: np.ndarray, doc_row: np.ndarray, doc: np.ndarray, min_docs: int, name: str
            ) -> pa.RecordBatch:
    """Sum counts and unite documents by place and word.

    ``row`` and ``word`` give the place and word of each count ``n``; ``doc_row`` says to which
    of these counts each entry of ``doc`` belongs.
    """
    # rows of one place stand together, which compresses well in a shuffle
    key = row.astype(np.int64) * len(words) + word
    keys, group = np.unique(key, return_inverse=True)
    total = np.bincount(group, n, len(keys)).astype(np.int64)
    enough = np.bincount(group, many, len(keys)) > 0
    owner = group[doc_row]
    order = np.lexsort((doc, owner))
    owner, doc = owner[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (doc[1:] != doc[:-1])
    owner, doc = owner[new], doc[new]
    enough |= np.bincount(owner, minlength=len(keys)) >= min_docs
    listed = ~enough[owner]
    place = places.take(pa.array(keys // max(len(words), 1)))
    return pa.RecordBatch.from_arrays(
        [place.field("lang"), place.field("source"), words.take(pa.array(keys % max(len(words), 1))),
         pa.array(total), pa.array(enough),
         list_array(pa.array(doc[listed]), np.bincount(owner[listed], minlength=len(keys)))],
        names=["lang", "source", name, "n", "many", "docs"])


def _places(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The different pairs of language and source, and the pair of every row."""
    lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    key = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    keys, row = np.unique(key, return_inverse=True)
    return (pa.StructArray.from_arrays(
        [lang.dictionary.take(pa.array(keys // len(source.dictionary))),
         source.dictionary.take(pa.array(keys % len(source.dictionary)))],
        names=["lang", "source"]), row)


def _chunk_counts(min_docs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in slices(_joined(batches, SLICE), size=SLICE):
            chunks = pc.ascii_split_whitespace(batch.column("text"))
            words = chunks.flatten().dictionary_encode()
            at = pc.list_parent_indices(chunks).to_numpy()
            # one count per document and chunk
            keys, n = np.unique(words.indices.to_numpy().astype(np.int64) * batch.num_rows + at,
                                return_counts=True)
            word, at = keys // batch.num_rows, keys % batch.num_rows
            solid = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)[word]
            word, at, n = word[solid], at[solid], n[solid]
            places, row = _places(batch)
            ids = batch.column("doc_id").to_numpy()
            yield _merged(places, words.dictionary, row[at], word, n, np.zeros(len(n), bool),
                          np.arange(len(n)), ids[at], min_docs, "chunk")
    return run


def _joined(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Join small batches, so that fewer partial counts leave a task."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            yield pa.concat_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.concat_batches(held)


def _term_counts(min_docs: int):
    """Cut every different chunk into terms and hand its counts on to them.

    Rows arrive sorted by the chunk's hash, so the rows of a chunk stand together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches, SLICE):
            chunks = batch.column("chunk").dictionary_encode()
            cut = pc.split_pattern_regex(pc.ascii_lower(chunks.dictionary), BETWEEN_TERMS)
            terms = cut.flatten().dictionary_encode()
            solid = pc.not_equal(terms.dictionary, "").to_numpy(zero_copy_only=False)
            firsts = cut.offsets.to_numpy() - cut.offsets[0].as_py()
            # one row per row of the batch and term of its chunk
            chunk = chunks.indices.to_numpy()
            each = np.diff(firsts)[chunk]
            source_row = np.repeat(np.arange(batch.num_rows), each)
            within = np.arange(len(source_row)) - np.repeat(np.cumsum(each) - each, each)
            term = terms.indices.to_numpy()[firsts[chunk][source_row] + within]
            keep = solid[term]
            source_row, term = source_row[keep], term[keep]
            docs = batch.column("docs")
            starts = docs.offsets.to_numpy() - docs.offsets[0].as_py()
            each = np.diff(starts)[source_row]
            doc_row = np.repeat(np.arange(len(source_row)), each)
            within = np.arange(len(doc_row)) - np.repeat(np.cumsum(each) - each, each)
            ids = docs.flatten().to_numpy()
            places, row = _places(batch)
            yield _merged(places, terms.dictionary, row[source_row], term,
                          batch.column("n").to_numpy()[source_row],
                          batch.column("many").to_numpy(zero_copy_only=False)[source_row],
                          doc_row, ids[starts[source_row][doc_row] + within], min_docs, "term")
    return run


def kept_term_counts(documents: DataFrame, min_docs: int = 10) -> DataFrame:
    """Occurrences ``n`` of every kept ``term`` per ``lang`` and ``source``.

    A language keeps the terms that at least ``min_docs`` of its documents have.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                            *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    chunks = rows.mapInArrow(_chunk_counts(min_docs), COUNTS.format("chunk"))
    terms = (chunks.repartition("chunk").sortWithinPartitions(F.xxhash64("chunk"))
             .mapInArrow(_term_counts(min_docs), COUNTS.format("term")))
    # one shuffle and one sort serve both groupings; the term comes first, since it tells most
    # rows apart.  A term's list of uses has one entry per source
    merged = (terms.repartition("term", "lang").groupBy("term", "lang", "source")
              .agg(F.sum("n").alias("n"), F.max("many").alias("many"),
                   F.flatten(F.collect_list("docs")).alias("docs")))
    docs = F.size(F.array_distinct(F.flatten(F.collect_list("docs"))))
    kept = (merged.groupBy("term", "lang")
            .agg(F.max("many").alias("many"), docs.alias("docs"),
                 F.collect_list(F.struct("source", "n")).alias("uses"))
            .where(F.col("many") | (F.col("docs") >= min_docs)))
    return stored(kept.select("lang", "term", F.explode("uses").alias("use"))
                  .select("lang", "use.source", "term", "use.n"), "source_divergence")


def _share(count, total, terms):
    """Smoothed share of a term in parts of a billion, rounded down, plus one."""
    exact = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)")
    whole = F.call_function("div", exact, (total + 2 * terms).cast("decimal(20,0)"))
    return (whole + 1).cast("long")


def _gap(p, q):
    """Squared difference over sum, rounded down; symmetric."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(documents: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare each source's use of terms with every other source and with its whole language.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    Null texts, languages and sources count as empty.  Rows that share a ``doc_id`` count as one
    document, and so do all rows without one.  Terms are runs of letters and non-ASCII
    characters with A-Z lower-cased; a language keeps those that ``min_docs`` of its documents
    have.  Each group of language and source, and each language, gives a kept term the share
    p = 1 + floor(10**9 * (count + 2) / (N + 2 V)), with N the group's occurrences of kept terms
    and V their number.  Two shares differ by floor((p - q)**2 / (p + q)).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has a
    row for every other source of the language with the differences summed over all kept terms;
    part ``term`` has the ``top`` terms that the source uses more than its language.  An empty
    table gives no rows.
    """
    counts = kept_term_counts(documents, min_docs)
    groups = documents.select(
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    overall = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("n")), "source_divergence")
    langs = overall.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("uses"),
                                                 F.count("*").alias("used"))
    # ``rare`` is the share of a kept term that the group never uses
    groups = stored(
        groups.join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
        .na.fill(0, ["terms", "total", "uses", "used"])
        .withColumn("rare", F.when(F.col("terms") > 0,
                                   _share(F.lit(0), F.col("uses"), F.col("terms")))),
        "source_divergence")
    shares = stored(
        counts.join(groups, ["lang", "source"])
        .join(overall.select("lang", "term", F.col("n").alias("everywhere")), ["lang", "term"])
        .select("lang", "source", "term", "rare",
                _share(F.col("n"), F.col("uses"), F.col("terms")).alias("p"),
                _share(F.col("everywhere"), F.col("total"), F.col("terms")).alias("q")),
        "source_divergence")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = (shares.where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       _gap(F.col("p"), F.col("q")).alias("value"))
               .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))
    pairs = (_source_pairs(groups, shares)
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(by_value)))
    return pairs.union(telling)


def _source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Summed differences of all ordered pairs of sources of one language.

    Most terms are missing in most sources.  So the sum starts as if no term were in both:
    a term of one source meets the other's ``rare`` share, which takes one step per different
    share.  Only terms that both have are then compared one by one.
    """
    steps = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("rare").alias("other_rare"))
    alone = (steps.join(other, "lang").where("source != item")
             .groupBy("lang", "source", "item")
             .agg(F.sum(F.col("times") * _gap(F.col("p"), F.col("other_rare"))).alias("alone")))
    x, y = shares.alias("x"), shares.alias("y")
    both = (x.join(y, ["lang", "term"]).where("x.source < y.source")
            .select("lang", F.col("x.source").alias("source"), F.col("y.source").alias("item"),
                    (_gap(F.col("x.p"), F.col("y.p")) - _gap(F.col("x.p"), F.col("y.rare"))
                     - _gap(F.col("x.rare"), F.col("y.p")) + _gap(F.col("x.rare"), F.col("y.rare"))
                     ).alias("change"))
            .groupBy("lang", "source", "item").agg(F.sum("change").alias("both")))
    g, h = groups.alias("g"), groups.alias("h")
    absent = F.col("g.terms") - F.col("g.used") - F.col("h.used")
    pairs = (g.join(h, "lang").where("g.source < h.source")
             .select("lang", F.col("g.source").alias("source"), F.col("h.source").alias("item"),
                     (absent * _gap(F.col("g.rare"), F.col("h.rare"))).alias("neither")))
    back = alone.select("lang", F.col("source").alias("item"), F.col("item").alias("source"),
                        F.col("alone").alias("back"))
    keys = ["lang", "source", "item"]
    total = sum((F.coalesce(c, F.lit(0)) for c in ("alone", "back", "both")),
                F.coalesce("neither", F.lit(0)))
    half = stored(pairs.join(alone, keys, "left").join(back, keys, "left").join(both, keys, "left")
                  .select(*keys, total.alias("value")), "source_divergence")
    return half.union(half.select("lang", F.col("item"), F.col("source"), "value"))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark each source."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
