"""Mining collocations, phrases whose words occur together far more often than apart, with stripes.

A stripe belongs to a prefix of words and counts the words that follow it.  The stripe of the empty prefix
counts all words, so the total of any stripe is the count that its prefix has in the stripe one word
shorter.  Stripes are built per task and merged element by element.  Everything the ranking needs comes from the merged stripes:
the counts of phrases and of their parts, and the most frequent extension of a phrase, which decides whether
a longer phrase stands for it.

A phrase can be frequent only if all its parts are.  So after the words, only pairs of frequent words
are counted, and then only longer phrases made of frequent pairs.  Which ones are frequent is told to all tasks
by a bit table of bounded size.  It may let others pass, which costs work but changes no result.

Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line breaks; a phrase lies within one piece.
Each language is counted on its own; a null language is ``und``.  A null text is empty.  Repeated rows count
as often as they occur.  An empty table gives no phrases.  Phrases are counted by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hybridrank.llm import batches as B
from hybridrank.llm.grouping import stored

LEAST_COUNT = 100
LONGEST_PHRASE = 5
#: Phrases returned for each language.
BEST = 2000
UNKNOWN_LANGUAGE = "und"

#: Entries that a task counts before it hands its stripes on; bounds its memory.
FLUSH_ENTRIES = 1 << 21
#: Words of text whose stripes are merged in one task, on average.
PART_WORDS = 1 << 22
#: Bits for each frequent phrase in the table sent to all tasks, and the most bits that it ever has.
BITS_EACH, MOST_BITS = 16, 1 << 28

_CHARACTERS = B.LOWER.copy()
_CHARACTERS[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = 10


def _extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of a phrase, from the keys of its prefix and of its last word."""
    return B.mix(prefix * np.uint64(0x9FB21C651E98DF25) + word)


class Words:
    """The words of some texts: a key for each (by language and word), and whether it follows the one before in its piece."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, offsets = B.text_bytes(texts)
        self.data = _CHARACTERS[data]
        self.starts, self.ends, first = B.word_spans(self.data, offsets)
        coded = pc.fill_null(languages.cast(pa.string()), UNKNOWN_LANGUAGE).dictionary_encode()
        self.languages = coded.dictionary.to_pylist()
        self.language = np.repeat(coded.indices.to_numpy(zero_copy_only=False), np.diff(first))
        salts = np.array([xxhash.xxh64_intdigest(x.encode()) for x in self.languages], np.uint64)
        self.keys = B.mix(B.span_hashes(self.data, self.starts, self.ends) ^ salts[self.language])
        piece = np.cumsum(self.data == 10, dtype=np.int32)[self.starts] if len(self.starts) else np.zeros(0, np.int32)
        self.follows = np.append(False, piece[1:] == piece[:-1])[: len(piece)]
        self.follows[first[:-1][first[:-1] < len(piece)]] = False

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The words at these places."""
        starts, sizes = self.starts[at], (self.ends - self.starts)[at]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        letters = self.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key, in the order of the keys, and its count."""
    order = np.argsort(keys)
    ranked = keys[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return order[first], np.diff(np.append(first, len(keys)))
    return order[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def count_words(docs: DataFrame) -> DataFrame:
    """(``lang``, ``word``, ``key``, ``n``) of all ``docs``; a row without a word has the language's number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]] = []

        def flush() -> pa.RecordBatch:
            keys, counts = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
            words, languages = (pa.concat_arrays([h[i] for h in held]) for i in (2, 3))
            held.clear()
            at, counts = _summed(keys, counts)
            return pa.RecordBatch.from_arrays(
                [languages.take(at), words.take(at).cast(pa.string()), pa.array(keys[at].view(np.int64)), pa.array(counts)], ["lang", "word", "key", "n"])

        for batch in batches:
            for i, j in B.slices(batch.column(0)):
                words = Words(batch.column(0)[i:j], batch.column(1)[i:j])
                at, counts = _summed(words.keys)
                names = pa.array(words.languages, pa.string())
                held.append((words.keys[at], counts, words.spelled(at), names.take(pa.array(words.language[at]))))
                totals = np.bincount(words.language, minlength=len(names))
                yield pa.RecordBatch.from_arrays([names, pa.nulls(len(names), pa.string()), pa.nulls(len(names), pa.int64()), pa.array(totals)], ["lang", "word", "key", "n"])
                if sum(len(h[0]) for h in held) >= FLUSH_ENTRIES:
                    yield flush()
        if held:
            yield flush()

    rows = B.map_batches(docs.select("text", "lang"), count, "lang string, word string, key long, n long")
    return rows.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


class FrequentKeys:
    """A bit table that holds all of a set of keys, and lets some others pass."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.shift = np.uint64(64 - (len(bits) * 8).bit_length() + 1)

    def hold(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> self.shift
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_keys(frequent: DataFrame) -> FrequentKeys:
    """The bit table of the column ``key``.  What reaches the driver is bounded by ``MOST_BITS``."""
    size = 1 << 12
    wanted = min(MOST_BITS, frequent.count() * BITS_EACH)
    while size < wanted:
        size *= 2
    at = F.shiftrightunsigned("key", 64 - size.bit_length() + 1)
    slots = frequent.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, int(at & 63)))").alias("bits"))
    table = slots.toArrow()
    words = np.zeros(size // 64, np.int64)
    words[table["slot"].to_numpy()] = table["bits"].to_numpy()
    return FrequentKeys(words.view(np.uint8))


def merged_stripes(docs: DataFrame, frequent: FrequentKeys, sizes: range, parts: int, least: int = LEAST_COUNT) -> DataFrame:
    """(``size``, ``prefix``, ``next``, ``key``, ``n``): the entries of at least ``least`` in the stripes of phrases of these sizes.

    For pairs, ``frequent`` holds words; for longer phrases it holds pairs.  A stripe is dealt to several
    tasks by its next words, so that a common prefix is not merged in one place.
    """
    held_in = docs.sparkSession.sparkContext.broadcast(frequent)

    def entries(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        frequent, keys, linked = held_in.value, words.keys, words.follows.copy()
        if sizes[0] == 2:
            common = frequent.hold(keys)
            linked[1:] &= common[1:] & common[:-1]
        ends = np.flatnonzero(linked)
        if sizes[0] > 2:
            ends = ends[frequent.hold(_extended(keys[ends - 1], keys[ends]))]
        prefix = keys
        for size in range(2, sizes[-1] + 1):
            if size >= sizes[0]:
                yield size, prefix[ends - 1], keys[ends]
            longer, held = np.zeros_like(keys), np.zeros(len(keys), bool)
            longer[ends], held[ends] = _extended(prefix[ends - 1], keys[ends]), True
            prefix, ends = longer, ends[held[ends - 1]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            for size in sizes:
                prefix, word = (np.concatenate([np.zeros(0, np.uint64), *(h[i] for h in held if h[0] == size)]) for i in (1, 2))
                keys = _extended(prefix, word)
                at, counts = _summed(keys)
                # Keys are in order, so each part is a range of them.
                edges = np.searchsorted(_part(keys[at], parts), np.arange(parts + 1))
                rows = [(p, size, prefix[at[a:b]].tobytes(), word[at[a:b]].tobytes(), counts[a:b].astype(np.uint32).tobytes())
                        for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
                if rows:
                    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["part", "size", "prefix", "next", "n"])
            held.clear()

        for batch in batches:
            for i, j in B.slices(batch.column(0)):
                held += entries(Words(batch.column(0)[i:j], batch.column(1)[i:j]))
                if sum(len(h[1]) for h in held) >= FLUSH_ENTRIES:
                    yield from flush()
        yield from flush()

    def merge(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])

        prefix, word = joined("prefix", np.uint64), joined("next", np.uint64)
        keys = _extended(prefix, word)
        at, counts = _summed(keys, joined("n", np.uint32).astype(np.int64))
        at, counts = at[counts >= least], counts[counts >= least]
        return pa.table({"size": pa.array(np.full(len(at), table["size"][0].as_py(), np.int32)), "prefix": prefix[at].view(np.int64),
                         "next": word[at].view(np.int64), "key": keys[at].view(np.int64), "n": counts})

    stripes = B.map_batches(docs.select("text", "lang"), count, "part int, size int, prefix binary, next binary, n binary")
    return B.map_groups(stripes, ["part", "size"], merge, "size int, prefix long, next long, key long, n long")


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def frequent_phrases(spark: SparkSession, docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``least`` times, and each language's number of words.

    The first table has ``lang``, ``words`` (an array) and ``n``; the second ``lang`` and ``total``.
    """
    counted = stored(spark, count_words(docs).where((F.col("n") >= least) | F.col("word").isNull()), "words")
    totals = counted.where("word is null").select("lang", F.col("n").alias("total"))
    words = counted.where(f"word is not null and n >= {least}")
    parts = 1 + (totals.agg(F.sum("total")).first()[0] or 0) // PART_WORDS
    pairs = stored(spark, merged_stripes(docs, frequent_keys(words), range(2, 3), parts, least), "stripes")
    stripes = {2: pairs}
    if longest > 2:
        longer = stored(spark, merged_stripes(docs, frequent_keys(pairs), range(3, longest + 1), parts, least), "stripes")
        stripes |= {size: longer.where(F.col("size") == size) for size in range(3, longest + 1)}

    last = words.select(F.col("key").alias("next"), F.col("word").alias("last"))
    phrases = [words.select("lang", F.array("word").alias("words"), "key", "n")]
    for size in range(2, longest + 1):
        before = phrases[-1].select("lang", "words", F.col("key").alias("prefix"))
        found = stripes[size].join(before, "prefix").join(last, "next")
        phrases.append(stored(spark, found.select("lang", F.array_append("words", F.col("last")).alias("words"), "key", "n"), "phrases"))
    every = phrases[0]
    for more in phrases[1:]:
        every = every.union(more)
    return every.select("lang", "words", "n"), totals


def collocations(spark: SparkSession, docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE, best: int = BEST) -> DataFrame:
    """The ``best`` collocations of each language in ``docs`` (``text``, ``lang``), by how much they exceed chance.

    A phrase that occurs ``a`` times is cut in two wherever that leaves the least ``score``, the thousandfold ratio of ``a`` to what its
    parts, with ``l`` and ``r`` occurrences among ``n`` words, would give by chance.  Phrases that never occur outside one
    longer phrase are left out.
    """
    phrases, totals = frequent_phrases(spark, docs, least, longest)
    counts = phrases.select("lang", F.array_join("words", " ").alias("part"), F.col("n").alias("times"))
    found = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")

    # The largest entry of a phrase's stripe, and of those that put a word before it.
    longer = found.where(F.size("words") > 2)
    inner = F.explode(F.array(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1))).alias("words")
    extended = longer.select("lang", inner, "a").groupBy("lang", "words").agg(F.max("a").alias("extended"))
    kept = found.join(extended, ["lang", "words"], "left").where("extended is null or extended < a")

    cuts = kept.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut",
                       F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"))
    sides = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "total", "l", "r")}
    sides = sides.select("lang", "phrase", "a", "cut", "l", "r", F.col("total").alias("n"),
                         (wide["a"] * 1000 * wide["total"]).alias("above"), (wide["l"] * wide["r"]).alias("below"))
    weakest = sides.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("w")).select("lang", "phrase", "w.*")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language's phrases are ranked in several tasks before the best of each meet in one.
    some = weakest.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    some = some.withColumn("place", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("place") <= best)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
