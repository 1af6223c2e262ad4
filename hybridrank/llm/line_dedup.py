"""Removing repeated and nearly repeated lines across a corpus.

A line is normalised to its lower-case words without punctuation.  Two lines are alike if their edit
similarity, counted in words, is at least 0.8: at most a fifth of the longer one's words are inserted,
removed or replaced.

Lines to compare are found without loss.  An edit breaks at most three runs of three words, so when
each line lists one more of its runs than the edits can break, and all lines list theirs in the same
order, two lines that are alike list a common run.  Short lines list pairs of words in the same way.  Runs of rare words come
first.  Most of them occur in one line only, and such a run needs no further work.  How rare a word is comes from all
texts: it decides how much is compared, never what is found.

Lines that are alike, directly or through others, form a group, and only its first occurrence is kept:
the first one in the document of the smallest id that has any.

Lines without a word are left alone.  Null texts stay null.  Rows equal in id and text are
one document and are treated alike; a line whose group occurs only in rows without an id is kept there.
An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrank.llm import batches as B
from hybridrank.llm.grouping import similar_groups, sized, stored

#: One word in so many may differ, counted in the longer line.
WORDS_PER_EDIT = 5
#: Different letters that stand for words when two lines are compared.
LETTERS, FIRST_LETTER = 1_900, 0x80
#: Words in a run, and the fewest and most words of the lines that list such runs.  Lines of six words can be like those of five, so they list both kinds.
RUNS = ((2, 4, 6), (3, 6, 1 << 40))
#: Counters that tell how common words are.
COUNTERS = 1 << 20
#: Listed runs that a task holds before it hands them on, and bytes of text whose runs are sorted in one task.
FLUSH_RUNS, PART_BYTES = 1 << 19, 24 << 20
#: Bytes of a run's key that tell it from the others of its part.  Runs that share them by chance are compared in vain.
RUN_BYTES = 5
#: Columns with the word parities of a line.  With half as many, most pairs of unlike lines of 100 words or more pass for alike.
ODD = ("odd_0", "odd_1", "odd_2", "odd_3")

_CHARACTERS = np.arange(256, dtype=np.uint8)
_CHARACTERS[[c for c in range(128) if not chr(c).isalnum() and c != 10]] = 32


def _words_only(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case text with punctuation turned into spaces, as bytes and offsets."""
    data, offsets = B.text_bytes(pc.utf8_lower(texts))
    data = _CHARACTERS[data]
    # Punctuation beyond ASCII: U+0080 to U+00BF, U+2000 to U+206F and U+3000 to U+303F.
    for lead, following, size in ((0xC2, range(0x80, 0xC0), 2), (0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3)):
        at = np.flatnonzero(data[:-1] == lead)
        at = at[np.isin(data[at + 1], following)]
        for k in range(size):
            data[at + k] = 32
    return data, offsets


class Lines:
    """The lines with a word of some texts: ``text`` and ``position``, a ``key`` of all words, and where the words are."""

    def __init__(self, texts: pa.Array):
        data, offsets = _words_only(texts)
        starts, ends, first = B.word_spans(data, offsets)
        self.words = B.span_hashes(data, starts, ends)
        breaks = np.flatnonzero(data == 10)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        # Every text opens a line, and so does every break.
        line = np.searchsorted(breaks, starts) + text
        self.first = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else np.zeros(0, np.int64)
        self.size = np.diff(np.append(self.first, len(line)))
        self.of = np.repeat(np.arange(len(self.first)), self.size)
        self.text = text[self.first]
        self.position = line[self.first] - self.text - np.searchsorted(breaks, offsets)[self.text]
        place = np.arange(len(line)) - self.first[self.of]
        mixed = B.mix(self.words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.key = B.mix(np.add.reduceat(mixed, self.first)) if len(line) else mixed

    def runs(self, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Line and key of every listed run; ``common`` counts words by the low bits of their hash."""
        often = np.log(common[(self.words & np.uint64(COUNTERS - 1)).astype(np.int64)]).astype(np.float32)
        found = [self._listed(often, words, fewest, most) for words, fewest, most in RUNS]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _listed(self, often: np.ndarray, words: int, fewest: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The rarest runs of ``words`` words of the lines of ``fewest`` to ``most`` words.

        An edit breaks at most ``words`` runs, and an inserted word one less.  So a line of ``n`` words has at most ``words * (n // 5)``
        runs that a line no longer than it lacks.  A longer line of ``m`` words has ``m - n`` words inserted, so it lacks at most
        ``words * (m // 5) - (m - n)``; that is most for the next multiple of five.
        """
        fits = (self.size >= fewest) & (self.size <= most)
        last = len(self.of) - words + 1
        at = np.flatnonzero((self.of[words - 1:] == self.of[:last]) & fits[self.of[:last]]) if last > 0 else np.zeros(0, np.int64)
        keys, rarity, line = np.full(len(at), words, np.uint64), np.zeros(len(at), np.float32), self.of[at]
        for k in range(words):
            keys, rarity = keys * np.uint64(0x9FB21C651E98DF25) + self.words[at + k], rarity + often[at + k]
        keys = B.mix(keys)
        order = np.lexsort((keys, rarity, line))
        keys, line = keys[order], line[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (line[1:] != line[:-1]))[: len(keys)]
        keys, line = keys[new], line[new]
        broken = np.maximum(words * (self.size // WORDS_PER_EDIT), self.size - (WORDS_PER_EDIT - words) * -(-self.size // WORDS_PER_EDIT))
        rank = np.arange(len(line)) - np.searchsorted(line, np.arange(len(self.size)))[line]
        listed = rank <= broken[line]
        return line[listed], keys[listed]

    def letters(self) -> pa.Array:
        """Each line with a letter of its own for every word."""
        code = FIRST_LETTER + (self.words >> np.uint64(32)).astype(np.int64) % LETTERS
        letters = np.stack([0xC0 | code >> 6, 0x80 | code & 63], 1).astype(np.uint8)
        return pa.LargeStringArray.from_buffers(len(self.size), pa.py_buffer(np.append(self.first, len(code)).astype(np.int64) * 2), pa.py_buffer(letters.tobytes()))

    def odd(self) -> list[np.ndarray]:
        """``len(ODD)`` times 64 bits for each line, each telling whether an odd number of words fall on it; an edit changes at most two."""
        bit = (self.words >> np.uint64(12)) % np.uint64(64 * len(ODD))
        one = np.uint64(1) << (bit & np.uint64(63))
        parts = [np.where(bit >> np.uint64(6) == part, one, np.uint64(0)) for part in range(len(ODD))]
        return [np.bitwise_xor.reduceat(p, self.first) if len(p) else p for p in parts]


def hashed_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: ``doc_id``, ``text_key``, ``position`` and ``line``, the key of its words."""
    keyed = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in B.slices(batch.column(2)):
                lines = Lines(batch.column(2)[i:j])
                text = pa.array(lines.text + i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(text), batch.column(1).take(text), pa.array(lines.position.astype(np.int32)), pa.array(lines.key.view(np.int64))],
                    ["doc_id", "text_key", "position", "line"])

    return B.map_batches(keyed, split, "doc_id long, text_key long, position int, line long")


def word_frequency(docs: DataFrame) -> np.ndarray:
    """How often the words of each counter occur in all texts, plus one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for i, j in B.slices(batch.column(0)):
                counts += np.bincount((Lines(batch.column(0)[i:j]).words & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])

    table = B.map_batches(docs.select("text"), count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(COUNTERS, np.int64)
    counts[table["at"].to_numpy()] += table["n"].to_numpy()
    return np.minimum(counts, 1 << 31)


def shared_runs(docs: DataFrame) -> DataFrame:
    """(``bucket``, ``item``, ``low``): the runs that at least two different lines list, these lines, and the smallest of them."""
    common = docs.sparkSession.sparkContext.broadcast(word_frequency(docs))
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def distinct(runs: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((lines, runs))
        runs, lines = runs[order], lines[order]
        new = np.append(True, (runs[1:] != runs[:-1]) | (lines[1:] != lines[:-1]))[: len(runs)]
        return runs[new], lines[new]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            runs, lines = distinct(*(np.concatenate([h[k] for h in held]) for k in (0, 1)))
            held.clear()
            part = (runs >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            edges = np.searchsorted(part, np.arange(parts + 1))
            short = runs.view(np.uint8).reshape(-1, 8)[:, :RUN_BYTES]
            rows = [(p, short[a:b].tobytes(), lines[a:b].tobytes()) for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))], ["part", "runs", "lines"])

        for batch in batches:
            for i, j in B.slices(batch.column(0)):
                lines = Lines(batch.column(0)[i:j])
                of, runs = lines.runs(common.value)
                held.append((runs, lines.key[of]))
                if sum(len(h[0]) for h in held) >= FLUSH_RUNS:
                    yield flush()
        if sum(len(h[0]) for h in held):
            yield flush()

    def meet(table: pa.Table) -> pa.Table:
        short, lines = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in table[c]]) for c, t in (("runs", np.uint8), ("lines", np.uint64)))
        runs = np.full(len(lines), table["part"][0].as_py() << 8 * RUN_BYTES, np.uint64)
        runs.view(np.uint8).reshape(-1, 8)[:, :RUN_BYTES] = short.reshape(-1, RUN_BYTES)
        runs, lines = distinct(runs, lines)
        same = runs[1:] == runs[:-1]
        shared = np.append(same, False) | np.append(False, same) if len(runs) else same
        runs, items = runs[shared], lines[shared].view(np.int64)
        first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))[: len(runs)]
        low = np.repeat(np.minimum.reduceat(items, first), np.diff(np.append(first, len(runs)))) if len(runs) else items
        return pa.table({"bucket": runs.view(np.int64), "item": items, "low": low})

    return B.map_groups(B.map_batches(docs.select("text"), listed, "part long, runs binary, lines binary"), ["part"], meet, "bucket long, item long, low long")


def line_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(``item``, ``leader``) for each ``line`` key of ``docs`` that is like another one."""

    def comparer(compared: DataFrame):
        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, j in B.slices(batch.column(0)):
                    lines = Lines(batch.column(0)[i:j])
                    once = np.unique(lines.key, return_index=True)[1]
                    odd = [pa.array(h[once].view(np.int64)) for h in lines.odd()]
                    yield pa.RecordBatch.from_arrays([pa.array(lines.key[once].view(np.int64)), lines.letters().take(pa.array(once)).cast(pa.string()), *odd], ["line", "letters", *ODD])

        wanted = stored(spark, compared.withColumnRenamed("item", "line"), "lines-compared")
        spelled = B.map_batches(docs.select("text"), spell, "line long, letters string, " + ", ".join(f"{c} long" for c in ODD)).join(sized(wanted), "line")
        texts = stored(spark, spelled.dropDuplicates(["line"]), "line-letters")

        def verify(pairs: DataFrame) -> DataFrame:
            both = pairs.join(texts.select("line", "letters").toDF("a", "text_a"), "a").join(texts.select("line", "letters").toDF("b", "text_b"), "b")
            longer, shorter = F.greatest(F.length("text_a"), F.length("text_b")), F.least(F.length("text_a"), F.length("text_b"))
            allowed = F.floor(longer / WORDS_PER_EDIT).cast("int")
            return both.withColumn("allowed", allowed).where(longer - shorter <= F.col("allowed")).where("levenshtein(text_a, text_b, allowed) >= 0").select("a", "b")

        return verify, texts.select(F.col("line").alias("item"), F.length("letters").alias("n"), *ODD)

    def near(x: str, y: str) -> Column:
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        edits = F.floor(F.greatest(n, m) / WORDS_PER_EDIT)
        odd = sum(F.bit_count(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}"))) for c in ODD)
        return (F.abs(n - m) <= edits) & (odd <= 2 * edits)

    return similar_groups(spark, shared_runs(docs), comparer, near)


def repeated_positions(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``text_key``, ``removed``): the positions of the lines to remove, for documents that have any."""
    lines = stored(spark, hashed_lines(docs), "lines")
    groups = line_groups(spark, docs)
    grouped = lines.join(sized(groups), F.col("line") == F.col("item"), "left").select(
        "doc_id", "text_key", "position", F.coalesce("leader", "line").alias("line"))
    holder = grouped.groupBy("line").agg(F.min("doc_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1")
    holder = stored(spark, holder, "line-holders")
    again = stored(spark, grouped.join(sized(holder), "line"), "repeated-lines")
    # In the holder, the first position stays.
    kept = again.where("doc_id = holder").groupBy("line", "text_key").agg(F.min("position").alias("first"))
    kept = stored(spark, kept, "first-lines")
    marked = again.join(sized(kept), ["line", "text_key"], "left")
    drop = marked.where((F.col("holder").isNotNull()) & (~F.col("doc_id").eqNullSafe(F.col("holder")) | (F.col("position") != F.col("first"))))
    return stored(spark, drop.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("removed")), "removed-lines")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, ``n_removed`` lines taken and ``n_left`` lines with a letter or digit left."""
    own = [c for c in docs.columns if c.lower() not in ("n_removed", "n_left")]
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"))
    removed = repeated_positions(spark, docs)
    joined = row.join(sized(removed), F.col("row.doc_id").cast("long").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key")), "left")
    left = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    taken = F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long")
    made = joined.select("row", F.struct(text.alias("text"), taken.alias("n_removed")).alias("made"))
    lines = F.filter(F.split("made.text", "\n"), lambda x: x.rlike(r"[\p{L}\p{N}]"))
    made = made.select("row", "made", F.when(F.col("made.text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_left"))
    return made.select(*((F.col("made") if c == "text" else F.col("row"))[c].alias(c) for c in own), "made.n_removed", "n_left")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed and ``n_chars`` brought up to date; a document left without any line goes."""
    clean = remove_repeated_lines(spark, docs).where("n_removed = 0 or n_left > 0")
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*(f"`{c}`" for c in docs.columns))
