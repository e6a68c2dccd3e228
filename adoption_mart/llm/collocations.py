"""Phrases whose words occur together far more often than chance would have it.

Phrases are counted level by level: one of three words can only be frequent if
both its halves of two words are. The frequent phrases of one level are sent out
as a double-array trie; on every text, all word positions walk through it at
once, and the positions that reach an accepting state are grown by one word and
counted. A level with more phrases than one trie may hold gets several tries
and one pass over the texts for each.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoption_mart.llm.spans import spans
from adoption_mart.session import store

# Most bytes of phrases in one trie, and of text that is worked on at a time.
TRIE_BYTES, TEXT_BYTES = 32 << 20, 1 << 20

# Tasks that rank the phrases of one language.
SHARES = 64
# Word numbers are read in digits of this base.
DIGIT = 64

PIECE_ENDS = ".,;:!?\x0b\x0c\r"
# Lower-cases A-Z, turns tabs into spaces and every end of a piece into a line end.
NORMAL = bytes.maketrans((string.ascii_uppercase + "\t" + PIECE_ENDS).encode(),
                         (string.ascii_lowercase + " " + "\n" * len(PIECE_ENDS)).encode())
COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64())])


class Words:
    """The words of some texts in order: their numbers in ``distinct``, pieces and languages."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        data = np.frombuffer(b"\n".join(texts).translate(NORMAL) + b"\n", np.uint8)
        inside = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[inside]))]).dictionary_encode()
        self.distinct, self.numbers = words.dictionary, words.indices.to_numpy().astype(np.int64)
        self.piece = np.searchsorted(np.flatnonzero(data == 10), starts)
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.langs, lang = np.unique(np.array(langs, object), return_inverse=True)
        self.lang = lang[np.searchsorted(text_ends, starts, side="right")]


class PhraseTrie:
    """Double-array trie of phrases of equally many words, given as space-joined UTF-8.

    Words are numbered, and a number is read digit by digit. A state is a slot;
    the digit ``d`` leads from state ``s`` to slot ``base[s] + d`` if ``check``
    there holds ``s``.
    """

    def __init__(self, phrases: pa.Array, length: int):
        self.phrases, self.length = phrases, length
        words = pc.split_pattern(phrases, " ").flatten().dictionary_encode()
        self.words = words.dictionary
        self.digits = 1
        while DIGIT ** self.digits < len(self.words):
            self.digits += 1
        numbers = words.indices.to_numpy().astype(np.int64).reshape(-1, length)
        self.base, self.check = np.zeros(1, np.int32), np.full(1, -2, np.int32)
        state = np.zeros(len(phrases), np.int64)
        for word in range(length):
            for digit in range(self.digits):
                steps, step = np.unique(state * DIGIT + numbers[:, word] // DIGIT ** digit % DIGIT, return_inverse=True)
                state = self._add(*np.divmod(steps, DIGIT))[step]
        self._extend(DIGIT)
        self.phrase = np.full(len(self.check), -1, np.int32)
        self.phrase[state] = np.arange(len(phrases))

    def _extend(self, slots: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(slots, np.int32)])
        self.check = np.concatenate([self.check, np.full(slots, -1, np.int32)])

    def _add(self, states: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Add steps sorted by state; returns the slots they lead to.

        States with many steps get new slots of their own; the others try free slots
        anywhere until all of their steps fall on some.
        """
        rng = np.random.default_rng(0)
        owners, first, sizes = np.unique(states, return_index=True, return_counts=True)
        base = np.zeros(len(owners), np.int64)
        many = np.flatnonzero(sizes >= DIGIT // 8)
        base[many] = len(self.check) + DIGIT * np.arange(len(many))
        self._extend(DIGIT * (len(many) + 1))
        steps = spans(first[many], sizes[many])
        self.check[np.repeat(base[many], sizes[many]) + digits[steps]] = states[steps]
        open_ = np.flatnonzero(sizes < DIGIT // 8)
        while len(open_):
            steps = spans(first[open_], sizes[open_])
            self._extend(len(steps) // 2 + 1)
            base[open_] = rng.integers(1, len(self.check) - DIGIT, len(open_))
            group = np.repeat(np.arange(len(open_)), sizes[open_])
            wanted = base[open_][group] + digits[steps]
            # The first state to name a slot may have it.
            named, winner = np.unique(wanted, return_index=True)
            lost = np.ones(len(wanted), bool)
            lost[winner[self.check[named] == -1]] = False
            placed = np.bincount(group, lost, len(open_)) == 0
            won = placed[group]
            self.check[wanted[won]] = states[steps[won]]
            open_ = open_[~placed]
        self.base[owners] = base
        return np.repeat(base, sizes) + digits

    def find(self, words: Words) -> np.ndarray:
        """For every word position the number of the phrase that starts there, or -1."""
        known = pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()
        numbers = known[words.numbers]
        at = np.arange(max(0, len(numbers) - self.length + 1))
        at = at[words.piece[at] == words.piece[at + self.length - 1]]
        state = np.zeros(len(at), np.int64)
        for word in range(self.length):
            known = numbers[at + word] >= 0
            at, state = at[known], state[known]
            for digit in range(self.digits):
                slot = self.base[state] + numbers[at + word] // DIGIT ** digit % DIGIT
                alive = self.check[slot] == state
                at, state = at[alive], slot[alive]
        found = np.full(len(numbers), -1, np.int64)
        found[at] = self.phrase[state]
        return found


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of rows of ``lang`` and ``text``, about ``TEXT_BYTES`` at a time."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        # Rows by the multiple of TEXT_BYTES in which they end.
        blocks = np.cumsum(pc.binary_length(texts).to_numpy()) // TEXT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield Words(texts[start:end].to_pylist(), batch.column("lang")[start:end].to_pylist())


def counted(words: Words, lang: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(words.langs[lang], pa.string()), phrases.cast(pa.string()), pa.array(counts, pa.int64())],
        schema=COUNTS)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in text_blocks(batches):
        keys, counts = np.unique(words.lang * len(words.distinct) + words.numbers, return_counts=True)
        lang, word = np.divmod(keys, max(1, len(words.distinct)))
        yield counted(words, lang, words.distinct.take(pa.array(word)), counts)


def count_grown(trie: PhraseTrie, whole: bool):
    """Count the phrases of one word more than those of ``trie`` that start with one of them.

    If ``trie`` is the ``whole`` level, they must end with one of them, too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in text_blocks(batches):
            found = trie.value.find(words)
            at = np.flatnonzero(found[:len(found) - trie.value.length] >= 0)
            last = at + trie.value.length
            good = words.piece[at] == words.piece[last]
            if whole:
                good &= found[at + 1] >= 0
            at, last = at[good], last[good]
            accepted = words.lang[at] * len(trie.value.phrases) + found[at]
            keys, counts = np.unique(accepted * len(words.distinct) + words.numbers[last], return_counts=True)
            accepted, word = np.divmod(keys, max(1, len(words.distinct)))
            lang, phrase = np.divmod(accepted, len(trie.value.phrases))
            yield counted(words, lang, pc.binary_join_element_wise(
                trie.value.phrases.take(pa.array(phrase)), words.distinct.take(pa.array(word)), b" "), counts)
    return count


def grown_phrases(texts: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """Counts of phrases one word longer than the ``frequent`` ones, of which they consist."""
    spark = texts.sparkSession
    phrases = frequent.select("phrase").distinct()
    tries = max(1, -(-(phrases.agg(F.sum(F.octet_length("phrase"))).first()[0] or 0) // TRIE_BYTES))
    passes = []
    for number in range(tries):
        part = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(tries)) == number).toArrow()["phrase"]
        if len(part):
            trie = PhraseTrie(part.cast(pa.binary()).combine_chunks(), length)
            passes.append(texts.mapInArrow(count_grown(spark.sparkContext.broadcast(trie), tries == 1),
                                           "lang string, phrase string, a long"))
    counts = passes[0] if passes else frequent.select("lang", "phrase", "a").limit(0)
    for other in passes[1:]:
        counts = counts.unionAll(other)
    return counts.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def parts(first, length) -> F.Column:
    """Words ``first`` (from 1) and following of ``words``, ``length`` in all, space-joined."""
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered: int = 50,
                 top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to ``max_words`` words by how strongly they stick together.

    ``docs`` has ``text`` and ``lang``; other columns don't matter. A-Z are
    lower-cased, ``.,;:!?`` and line ends part pieces, spaces and tabs words.
    Phrases lie within pieces and occur ``a`` times, at least ``min_count``. Cut
    in two, the parts occur ``l`` and ``r`` times, and ``score`` is a million
    times a * a / (l * r), rounded down, for the cut that scores lowest (the first
    such). ``n`` is the number of words of the language. A phrase is left out
    if ``covered`` percent of its occurrences lie within one longer phrase.

    Ties in score go to the higher ``a``, then to the phrase that sorts first. A
    null text is empty, a null ``lang`` is ``und``; repeated rows count again. No
    texts give no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = store(texts.mapInArrow(count_words, "lang string, phrase string, a long")
                   .groupBy("lang", "phrase").agg(F.sum("a").alias("a")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = [counts.where(F.col("a") >= min_count)]
    for length in range(1, max_words):
        longer = grown_phrases(texts, frequent[-1], length).where(F.col("a") >= min_count)
        frequent.append(store(longer, f"phrases-of-{length + 1}"))
    known = frequent[0]
    for level in frequent[1:]:
        known = known.unionAll(level)

    phrases = known.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", parts(F.lit(1), F.col("k")).alias("left"),
                    parts(F.col("k") + 1, F.size("words")).alias("right"))
            .join(known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]))
    # Whole numbers of up to 38 digits.
    score = F.expr("cast(a as decimal(19)) * cast(a as decimal(19)) * 1000000"
                   " div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda first: parts(first, length))))
    around = (phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("around"), F.lit(0)) < covered * F.col("a")))

    def best(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy("lang", *group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)

    # The best of each language are among the best of its shares, which are ranked apart.
    shares = best(kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))), "share")
    return (best(shares).join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
