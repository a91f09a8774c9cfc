"""Groups of spelling variants: rare words that differ by one character from a much more frequent word.

All edits of every word of the vocabulary are looked up in Bloom filters, one for each word length, which are small enough to
be sent to every task.  Only the few edits that may be words are joined with the vocabulary, which removes the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.session import cut_lineage, ship_package

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A word is a variant of a near word that is at least so many times as frequent.
LEAST_RATIO = 5
#: Latin letters of western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Filter size: 64-bit blocks for each word, and at most so many in all (64 MB); a fuller filter lets more edits through.
BLOCKS_PER_WORD = 0.5
MOST_BLOCKS = 1 << 23
#: Bits that a word sets in its block.
WORD_BITS = 5
#: Probes that a task computes at a time.
PROBES = 4_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def document_words(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``least_length`` letters in the whole ``text`` s, A-Z in lower case.

    Null and empty texts have none, and repeated rows count each time.  Other columns are not read.
    """
    words = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(words).alias("word")).select(
        "doc_id", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))


def word_counts(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """The vocabulary of a table of single ``word`` s: those long and frequent enough, with their number ``n``."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


# -- Bloom filters -----------------------------------------------------------------
def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D) ^ (x >> np.uint64(33))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length + 1, _STEP | np.uint64(1)), dtype=np.uint64)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their code points, one row for each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer("".join([words[i] for i in at]).encode("utf-32-le"), "<u4").reshape(len(at), length)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """A sum over all characters, so that the sum of an edited word follows from that of the word."""
    return (_mixed(codes.astype(np.uint64) + np.uint64(1)) * _powers(codes.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


class Filters:
    """Blocked Bloom filters, one for each word length: all bits of a word lie in one 64-bit block."""

    def __init__(self, words_by_length: dict[int, int]):
        share = min(BLOCKS_PER_WORD, MOST_BLOCKS / max(1, sum(words_by_length.values())))
        self.firsts, self.sizes, self.total = {}, {}, 0
        for length, n in sorted(words_by_length.items()):
            self.firsts[length], self.sizes[length] = self.total, max(1, int(n * share))
            self.total += self.sizes[length]
        self.blocks = np.zeros(0, np.uint64)

    def place(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word and its bits there."""
        mixed = _mixed(sums)
        block = self.firsts[length] + ((mixed >> np.uint64(32)) * np.uint64(self.sizes[length]) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(len(sums), np.uint64)
        for i in range(WORD_BITS):
            bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
        return block, bits

    def may_hold(self, sums: np.ndarray, length: int) -> np.ndarray:
        """False for sums of texts that are no word of this length."""
        if length not in self.sizes:
            return np.zeros(len(sums), bool)
        block, bits = self.place(sums, length)
        return self.blocks[block] & bits == bits


def build_filters(vocabulary: DataFrame) -> Filters:
    """Filters of all words; tasks make blocks, of which the driver gets one number each."""
    ship_package(vocabulary.sparkSession)
    counts = vocabulary.groupBy(F.length("word").alias("length")).count().collect()
    filters = Filters({row["length"]: row["count"] for row in counts})

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column("word").to_pylist()):
                block, bits = filters.place(_hashes(codes), codes.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    blocks = (vocabulary.select("word").mapInArrow(placed, "block long, bits long")
              .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    filters.blocks = np.zeros(filters.total, np.uint64)
    filters.blocks[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy().view(np.uint64)
    return filters


# -- neighbours --------------------------------------------------------------------
def possible_neighbours(vocabulary: DataFrame, filters: Filters) -> DataFrame:
    """Pairs of a ``word`` with its ``n`` and an ``edit`` of it that may be a word.

    Each pair of near words is found from one side: the longer word loses a character, or a character becomes a larger one.
    """
    ship_package(vocabulary.sparkSession)
    spark = vocabulary.sparkSession
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    letters = np.array(sorted(ord(row["letter"]) for row in letters if row["letter"]), np.uint32)
    shared = spark.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value, _mixed(letters.astype(np.uint64) + np.uint64(1))
        for batch in batches:
            words, counts = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for places, all_codes in _by_length(words):
                length = all_codes.shape[1]
                rows = max(1, PROBES // (length * len(letters)))
                for first in range(0, len(places), rows):
                    at, codes = places[first:first + rows], all_codes[first:first + rows]
                    own = _mixed(codes.astype(np.uint64) + np.uint64(1)) * _powers(length)[:-1]
                    sums = own.sum(axis=1, dtype=np.uint64)
                    found, edits = [], []
                    # one character less; of equal neighbours the last one goes
                    goes = np.ones(codes.shape, bool)
                    goes[:, :-1] = codes[:, :-1] != codes[:, 1:]
                    row, place = np.nonzero(goes)
                    before = np.cumsum(own, axis=1, dtype=np.uint64)
                    inverse = np.uint64(pow(int(_STEP | np.uint64(1)), -1, 1 << 64))
                    less = (before - own)[row, place] + (sums[row] - before[row, place]) * inverse
                    hit = known.may_hold(less, length - 1)
                    found += row[hit].tolist()
                    edits += [words[at[r]][:p] + words[at[r]][p + 1:] for r, p in zip(row[hit], place[hit])]
                    # a larger character in the place of one
                    row, place, letter = np.nonzero(codes[:, :, None] < letters)
                    other = sums[row] - own[row, place] + weights[letter] * _powers(length)[place]
                    hit = known.may_hold(other, length)
                    found += row[hit].tolist()
                    edits += [words[at[r]][:p] + chr(letters[c]) + words[at[r]][p + 1:]
                              for r, p, c in zip(row[hit], place[hit], letter[hit])]
                    own_places = at[np.array(found, np.int64)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([words[i] for i in own_places], pa.string()), pa.array(counts[own_places]), pa.array(edits, pa.string())],
                        ["word", "n", "edit"])

    return vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, edit string")


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one character, from both sides: ``word, near, near_n``."""
    pairs = possible_neighbours(vocabulary, build_filters(vocabulary)).join(
        vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    both = F.array(F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
                   F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def variants(vocabulary: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """Every word of a vocabulary (distinct ``word`` s with ``n``) with its usual form.

    ``form`` is the most frequent near word, the first in code-point order among equals, if it is at least ``least_ratio``
    times as frequent; ``root`` is where following the forms ends, the word itself if it has none.
    """
    vocabulary = cut_lineage(vocabulary.select("word", "n"))
    best = neighbours(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    usual = -F.col("best.less") >= least_ratio * F.col("n")
    words = cut_lineage(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    return words.join(roots(words), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(words: DataFrame) -> DataFrame:
    """Where the forms of each word with a ``form`` end; each turn doubles the steps that are taken at once."""
    reached = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = cut_lineage(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                         F.col("further").isNotNull().alias("moved")))
        reached = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return reached
