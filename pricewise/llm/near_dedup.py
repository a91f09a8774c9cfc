"""Groups of nearly equal documents by consistent weighted sampling.

A text is a weighted set of runs of five words.  A run weighs as often as it occurs, times the mean rarity of its words
between 1 and 2.  Improved consistent weighted sampling draws from each set samples that two sets share with a chance of
their weighted Jaccard similarity.  Documents that share all samples of a band are candidates, and the exact similarity of
the texts decides.  Each is first compared with a few hubs of its band, which gathers large groups of copies in a few
comparisons for each document.  Where that leaves a band with several classes, all its documents of different classes are
compared, which finds the links between documents that are both far from the hubs.  A task that compares them returns only
links that join two classes, fewer than it has documents, so pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.wordhash import Words, mix, sequence_hashes, word_slices
from pricewise.session import cut_lineage, ship_package

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 3
SAMPLES = BANDS * ROWS
#: Candidates that share fewer samples than this are dropped before their texts are read; at a similarity of 0.8 this
#: happens to about one pair in ten thousand.
LEAST_SHARED = 15
#: Word frequencies are counted in this many places, whatever the vocabulary.
FREQUENCY_PLACES = 1 << 16
_DRAWS = 1 << 14
#: Bands of more members, and texts of more characters in all, are split into blocks, and each task compares two blocks.
BLOCK_MEMBERS = 4096
BLOCK_CHARACTERS = 16_000_000


def _draws() -> np.ndarray:
    """Logarithm of c, r and beta of the sampling for each place and sample."""
    random = np.random.default_rng(5)
    shape = (_DRAWS, SAMPLES)
    return np.stack([np.log(random.gamma(2, 1, shape)), random.gamma(2, 1, shape), random.random(shape)], axis=1).astype(np.float32)


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """For each place, how many texts have a word that falls there."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_PLACES, dtype=np.int64)
        for batch in batches:
            for words in word_slices(batch.column("text")):
                places = (words.hashes & np.uint64(FREQUENCY_PLACES - 1)).astype(np.int64)
                seen = np.unique(words.owners() * FREQUENCY_PLACES + places)
                total += np.bincount(seen & (FREQUENCY_PLACES - 1), minlength=FREQUENCY_PLACES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "texts"])

    counted = docs.select("text").mapInArrow(count, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts"))
    table = counted.toArrow()  # one row for each place at most
    out = np.zeros(FREQUENCY_PLACES, dtype=np.int64)
    out[table["place"].to_numpy()] = table["texts"].to_numpy()
    return out


def rarities(frequencies: np.ndarray, texts: int) -> np.ndarray:
    """From 1 for a word in every text to 2 for a word in none."""
    return 1 + np.log((texts + 1) / (np.minimum(frequencies, texts) + 1)) / np.log(texts + 1 + 1e-9)


def weighted_shingles(words: Words, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text: the text's place in the slice (ascending), the run's hash, and its weight."""
    owners, hashes = words.owners(), sequence_hashes(words.hashes, SHINGLE)
    n = len(hashes)
    sums = np.concatenate([[0.0], np.cumsum(rarity[(words.hashes & np.uint64(FREQUENCY_PLACES - 1)).astype(np.int64)])])
    weights = (sums[SHINGLE:] - sums[:-SHINGLE]) / SHINGLE if n else np.zeros(0)
    inside = np.flatnonzero(owners[:n] == owners[SHINGLE - 1:]) if n else np.zeros(0, np.int64)
    keys = hashes[inside] ^ mix(owners[inside].astype(np.uint64) + np.uint64(1))
    _, first, times = np.unique(keys, return_index=True, return_counts=True)
    order = np.argsort(first)
    chosen = inside[first[order]]
    return owners[chosen], hashes[chosen], weights[chosen] * times[order]


def signatures(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``doc_id``, its ``samples`` (array of int) and the ``size`` of the text, for every text of at least five words."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = _draws()
        for batch in batches:
            ids, sizes = batch.column("doc_id").to_numpy(), pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)
            for words in word_slices(batch.column("text"), 500_000):
                owners, hashes, weights = weighted_shingles(words, rarity)
                if not len(owners):
                    continue
                log_weights = np.log(weights).astype(np.float32)[:, None]
                places = (hashes >> np.uint64(40)).astype(np.int64) % _DRAWS
                starts = np.flatnonzero(np.diff(owners, prepend=-1))
                codes = np.zeros((len(starts), SAMPLES), dtype=np.uint64)
                for low in range(0, SAMPLES, 10):
                    log_c, r, beta = draws[:, :, low:low + 10][places].transpose(1, 0, 2)
                    t = np.floor(log_weights / r + beta)
                    score = log_c - r * (t - beta + 1)
                    least = np.minimum.reduceat(score, starts, axis=0)
                    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(owners)))
                    rows, columns = np.nonzero(score == least[group])
                    codes[group[rows], low + columns] = mix(hashes[rows] + t[rows, columns].astype(np.int64).astype(np.uint64))
                samples, rows = (codes >> np.uint64(33)).astype(np.int32), words.rows.start + owners[starts]
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), sample_lists(samples), pa.array(sizes[rows])], ["doc_id", "samples", "size"])

    return docs.select("doc_id", "text").mapInArrow(sample, "doc_id long, samples array<int>, size long")


def sample_lists(samples: np.ndarray) -> pa.Array:
    """A row of ``SAMPLES`` numbers for each text as a list column."""
    return pa.FixedSizeListArray.from_arrays(pa.array(samples.ravel(), pa.int32()), SAMPLES).cast(pa.list_(pa.int32()))


def band_keys(samples: str = "samples") -> Column:
    """A hash of each band of a signature."""
    return F.array(*[F.xxhash64(F.lit(band), *[F.get(samples, F.lit(band * ROWS + i)) for i in range(ROWS)]) for band in range(BANDS)])


def shared_samples(left: str, right: str) -> Column:
    """In how many samples two signatures agree."""
    return reduce(lambda total, i: total + (F.get(left, F.lit(i)) == F.get(right, F.lit(i))).cast("int"), range(SAMPLES), F.lit(0))


def hub_pairs(signed: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of documents with a band in common, each document only with the band's hubs.

    The hubs are the smallest id and the first and last ids by a hash, so their number doesn't grow with the band.
    """
    members = signed.select("doc_id", F.explode(band_keys()).alias("band"))
    order = F.xxhash64("doc_id")
    hubs = (members.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                        F.min(F.struct(order, "doc_id")).alias("first"), F.max(F.struct(order, "doc_id")).alias("last"))
            .where("low < high").select("band", F.array_distinct(F.array("low", "first.doc_id", "last.doc_id")).alias("hubs")))
    pairs = (members.join(hubs, "band").select("doc_id", F.explode("hubs").alias("hub")).where("doc_id != hub")
             .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct())
    side = lambda name: signed.select(F.col("doc_id").alias(name), F.col("samples").alias(f"samples_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(shared_samples("samples_a", "samples_b") >= LEAST_SHARED).select("a", "b")


def _wanted(one: int, signs: np.ndarray, classes: np.ndarray, sides: np.ndarray | None, at: int) -> np.ndarray:
    """Members of a band's blocks to compare with ``one``: of other classes, with enough common samples, this band the first.

    Where two blocks meet, ``sides`` tells them apart, and only members of the other one count.
    """
    chosen = classes != classes[one]
    if sides is not None:
        chosen &= sides != sides[one]
    chosen = np.flatnonzero(chosen)
    equal = signs[chosen] == signs[one]
    close = np.count_nonzero(equal, axis=1) >= LEAST_SHARED
    chosen, equal = chosen[close], equal[close]
    return chosen[equal.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == at]


def unsettled_members(signed: DataFrame) -> DataFrame:
    """Members of bands that hold several classes and have someone to compare there, with the number of ``others``.

    A large band is split into blocks, and every two blocks meet once (``low`` and ``high``), except for those of the largest
    class with each other, so that no task holds a band alone.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            bounds = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())])
            ids, classes, blocks, samples = members.flatten().flatten()
            ids, classes, blocks = (x.to_numpy() for x in (ids, classes, blocks))
            samples = samples.flatten().to_numpy().reshape(-1, SAMPLES)
            keys = [batch.column(name).to_numpy() for name in ("band", "at", "low", "high")]
            for i, (band, at, low, high) in enumerate(zip(*keys)):
                own = slice(bounds[i], bounds[i + 1])
                sides = blocks[own] if low < high else None
                others = np.array([len(_wanted(one, samples[own], classes[own], sides, at)) for one in range(bounds[i + 1] - bounds[i])])
                some = np.flatnonzero(others)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(some), key)) for key in (band, at, low, high)]
                    + [pa.array(x[own][some]) for x in (ids, classes, blocks)] + [sample_lists(samples[own][some]), pa.array(others[some])],
                    ["band", "at", "low", "high", "doc_id", "class_id", "block", "samples", "others"])

    members = signed.select("doc_id", "class_id", "samples", "size", F.posexplode(band_keys()).alias("at", "band"))
    blocks = lambda n, size: F.greatest(F.ceil(n / BLOCK_MEMBERS), F.ceil(size / BLOCK_CHARACTERS)).cast("int")
    rest, size = F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")
    large = (F.col("n") > BLOCK_MEMBERS) | (F.col("size") > BLOCK_CHARACTERS)
    mixed = (members.groupBy("band", "class_id").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
             .groupBy("band").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "class_id", "size")).alias("main"))
             .where("n > main.n")
             .select("band", F.when(large, F.col("main.class_id")).alias("main"), F.when(large, blocks(rest, size)).otherwise(1).alias("others"),
                     F.when(large, blocks(F.col("main.n"), F.col("main.size"))).otherwise(0).alias("mains")))
    in_main, order = F.coalesce(F.col("class_id") == F.col("main"), F.lit(False)), F.xxhash64("doc_id")
    rows = (members.join(mixed, "band")
            .withColumn("block", F.when(in_main, F.col("others") + F.pmod(order, "mains")).otherwise(F.pmod(order, "others")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") + F.when(in_main, 0).otherwise(F.col("mains")) - 1))))
    groups = (rows.groupBy("band", "at", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
              .agg(F.collect_list(F.struct("doc_id", "class_id", "block", "samples")).alias("members")))
    return groups.mapInArrow(search, "band long, at int, low int, high int, doc_id long, class_id long, block int, samples array<int>, others long")


def connecting_links(members: DataFrame, docs: DataFrame, rarity: np.ndarray, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``(a, b)`` between unsettled members that connect the same documents as all links of this similarity do.

    Every two blocks of a band are compared in one task, which reads each text once.  Members with many others to compare
    come first, and documents that links have connected meanwhile are not compared again.
    """
    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("others", "descending"), ("doc_id", "ascending")])
        ids, at = group["doc_id"].to_numpy(), group["at"][0].as_py()
        _, classes = np.unique(group["class_id"].to_numpy(), return_inverse=True)
        sides = group["block"].to_numpy() if group["low"][0].as_py() < group["high"][0].as_py() else None
        signs = group["samples"].combine_chunks().flatten().to_numpy().reshape(-1, SAMPLES)
        hashes, weights, sizes = [np.zeros(0, np.uint64)], [np.zeros(0)], np.zeros(len(ids), np.int64)
        for words in word_slices(group["text"].combine_chunks()):
            owners, own_hashes, own_weights = weighted_shingles(words, rarity)
            sizes[words.rows.start:words.rows.stop] = np.bincount(owners, minlength=len(words.rows))
            hashes.append(own_hashes)
            weights.append(own_weights)
        _, runs = np.unique(np.concatenate(hashes), return_inverse=True)
        weights, starts = np.concatenate(weights), np.cumsum(sizes) - sizes
        totals = np.bincount(np.repeat(np.arange(len(ids)), sizes), weights, len(ids))
        dense, found = np.zeros(len(weights)), [np.zeros((2, 0), np.int64)]
        for one in range(len(ids)):
            others = _wanted(one, signs, classes, sides, at)
            if not len(others):
                continue
            own = slice(starts[one], starts[one] + sizes[one])
            dense[runs[own]] = weights[own]
            ends = np.cumsum(sizes[others])
            places = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
            common = np.add.reduceat(np.minimum(dense[runs[places]], weights[places]), ends - sizes[others])
            dense[runs[own]] = 0
            near = others[common >= similarity * (totals[one] + totals[others] - common)]
            near = near[np.unique(classes[near], return_index=True)[1]]  # one link to each class
            classes[np.isin(classes, classes[near])] = classes[one]
            found.append(np.stack([np.full(len(near), one), near]))
        links = ids[np.concatenate(found, axis=1)]
        return pa.table({"a": links.min(axis=0), "b": links.max(axis=0)})

    return (members.join(docs.select("doc_id", "text"), "doc_id").groupBy("band", "at", "low", "high")
            .applyInArrow(compare, "a long, b long"))


def similar_pairs(pairs: DataFrame, docs: DataFrame, rarity: np.ndarray, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose texts have at least this weighted Jaccard similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                both = pa.chunked_array([part.column("text_a"), part.column("text_b")]).combine_chunks()
                sets = [({}, {}) for _ in range(len(part))]
                for words in word_slices(both):
                    owners, hashes, weights = weighted_shingles(words, rarity)
                    bounds = np.searchsorted(owners, np.arange(len(words.rows) + 1))
                    for i, row in enumerate(words.rows):
                        own = slice(bounds[i], bounds[i + 1])
                        order = np.argsort(hashes[own])
                        pair = sets[row % len(part)][row // len(part)]
                        pair["hashes"], pair["weights"] = hashes[own][order], weights[own][order]
                near = []
                for left, right in sets:
                    _, i, j = np.intersect1d(left["hashes"], right["hashes"], assume_unique=True, return_indices=True)
                    common = np.minimum(left["weights"][i], right["weights"][j]).sum()
                    near.append(common >= similarity * (left["weights"].sum() + right["weights"].sum() - common))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null").repartition("doc_id")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``doc_id, class_id``."""
    both = cut_lineage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("a")).alias("class_id")))
    while True:
        known = labels.select(F.col("doc_id").alias("b"), F.col("class_id").alias("offered"))
        near = both.join(known, "b").groupBy(F.col("a").alias("doc_id")).agg(F.min("offered").alias("offered"))
        lower = labels.join(near, "doc_id").select("doc_id", F.least("class_id", "offered").alias("class_id"), F.col("class_id").alias("old"))
        # a label's own label is at least as low, which halves the way along chains
        ahead = labels.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("next"))
        new = cut_lineage(lower.join(ahead, "class_id", "left").select("doc_id", F.least("class_id", "next").alias("class_id"), "old"))
        labels = new.select("doc_id", "class_id")
        if new.where("class_id < old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` (its smallest member) and ``keep`` (true for that member).

    Documents are in one class when links of at least this similarity, or equal texts, connect them.  Texts of less than
    five words have equal texts only.  Documents without an id or a text are classes of their own.  Other columns are
    ignored; repeated ids give repeated rows.
    """
    ship_package(docs.sparkSession)
    named = docs.where("doc_id is not null and text is not null")
    digests = named.select("doc_id", F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = cut_lineage(digests.join(first, "digest").where("doc_id > first").select("doc_id", "first").distinct())

    texts = docs.count()
    rarity = rarities(word_frequencies(docs), texts)
    signed = cut_lineage(signatures(named, rarity).join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]))
    tried = cut_lineage(hub_pairs(signed))
    classes = components(similar_pairs(tried, named, rarity, similarity))
    labelled = signed.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    rest = cut_lineage(unsettled_members(labelled))
    if not rest.isEmpty():
        links = connecting_links(rest, named.dropDuplicates(["doc_id"]), rarity, similarity)
        stars = classes.where("class_id < doc_id").select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"))
        classes = components(stars.unionByName(links))

    own = docs.select("doc_id").join(copies, "doc_id", "left").withColumn("first", F.coalesce("first", "doc_id"))
    return (own.join(classes.withColumnRenamed("doc_id", "first"), "first", "left")
            .select("doc_id", F.coalesce("class_id", "first").alias("class_id"))
            .withColumn("keep", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
