"""Collocations: phrases whose words stand together far more often than chance, by language.

Counting every run of words would mean shuffling mostly rare phrases.  Here only suffixes
travel: each word with the few words that follow it.  Sorting suffixes brings equal phrases
together, and the number of suffixes that share their first words is the phrase's count.

1. Words are counted.  A phrase is at most as frequent as its rarest word, so a suffix ends
   before the first word that is too rare.
2. Pairs of the remaining words are counted too, but only in counters that several pairs share,
   so their words needn't travel.  A suffix also ends before the first pair whose counter stays
   too low, and most suffixes then have fewer than two words and needn't travel either.
3. Every suffix goes to the group that its leading words name.  Normally that is one word; as
   long as the words are so frequent that they would overload a group, one more is taken.
4. Each group sorts pointers to its suffixes with a three-way quicksort, word by word.  The
   middle part of each step holds one phrase and its size is the count.  A part that holds
   too few suffixes is left unsorted.
5. Phrases are scored against the counts of their parts.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import new_run_dir, write_table
from eventide.sources.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000

#: The phrases of a language are ranked in so many shares first.
SHARES = 64

#: Counters that tell whether a word can be frequent.  Words that share one only let more
#: suffixes through; the counts stay exact.
SKETCH_SIZE = 1 << 20
#: There are so many counters of pairs that the average one stays below this part of the least
#: count (1/8), and so many of them travel in one row.
PART_OF_COUNT, COUNTERS_PER_ROW = 8, 1 << 15
#: Bits that tell whether a pair can be frequent: so many for each high counter, and at most.
#: Here, too, pairs that share a bit only let more suffixes through.
BITS_PER_PAIR, MAX_PAIR_BITS = 16, 1 << 28
#: Words cut into suffixes at once, and suffixes sorted at once.
WORDS_AT_ONCE = 1 << 21
SUFFIXES_PER_GROUP = 1 << 22

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_BREAKS + b"\t", b"\n" * len(_BREAKS) + b" ")


def words_and_breaks(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased, a line feed at each break, and empty strings."""
    return text.lower().translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, count`` for what a task has read, in parts of bounded size."""
    counts: dict[str, Counter] = {}

    def taken() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(b"", None)
            found.pop(b"\n", None)
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found.values(), pa.int64())], ["lang", "word", "count"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.setdefault(lang, Counter()).update(words_and_breaks(text.as_py()))
            if sum(map(len, counts.values())) > WORDS_AT_ONCE:
                yield from taken()
    yield from taken()


class _Words(dict):
    """Numbers the words of one task that can be frequent; all others are 0, like a break."""

    def __init__(self, sketch: np.ndarray):
        super().__init__()
        self.sketch = sketch
        self.texts, self.counts, self.hashes = [b""], [0], [0]

    def of(self, lang: str) -> _Lexicon:
        if lang not in self:
            self[lang] = _Lexicon(self, zlib.crc32(lang.encode() + b"\t"))
        return self[lang]


class _Lexicon(dict):
    def __init__(self, words: _Words, seed: int):
        super().__init__({b"": -1, b"\n": 0})
        self.words, self.seed = words, seed

    def __missing__(self, word: bytes) -> int:
        code = zlib.crc32(word, self.seed)
        count = int(self.words.sketch[code % len(self.words.sketch)])
        number = len(self.words.texts) if count else 0
        if number:
            self.words.texts.append(word)
            self.words.counts.append(count)
            self.words.hashes.append(code)
        self[word] = number
        return number


def _numbered(batches: Iterator[pa.RecordBatch], words: _Words) -> Iterator[dict[str, list[np.ndarray]]]:
    """The numbers of the words in each text by language, for so many texts at once; each ends with 0."""
    held: dict[str, list[np.ndarray]] = {}
    waiting = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = words_and_breaks(text.as_py())
            numbers = np.fromiter(map(words.of(lang).__getitem__, found), np.int32, len(found))
            held.setdefault(lang, []).append(np.append(numbers[numbers >= 0], np.int32(0)))
            waiting += len(found)
            if waiting > WORDS_AT_ONCE:
                yield held
                held.clear()
                waiting = 0
    if held:
        yield held


def _suffixes(numbers: np.ndarray, follows: np.ndarray, max_words: int) -> np.ndarray:
    """One column per suffix of two words or more; the places after its end are 0.

    A suffix goes on from a word to the next where ``follows`` says so.
    """
    padded, follows = (np.concatenate([part, np.zeros(max_words, part.dtype)]) for part in (numbers, follows))
    rows = [numbers]
    for ahead in range(1, max_words):
        before, after = slice(ahead - 1, ahead - 1 + len(numbers)), slice(ahead, ahead + len(numbers))
        rows.append(np.where((rows[-1] > 0) & follows[before], padded[after], 0))
    return np.stack(rows)[:, rows[1] > 0]


def _counted(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal suffixes merged, with how many there were."""
    mixed = np.zeros(suffixes.shape[1], np.uint64)
    for row in suffixes:
        mixed = (mixed ^ row.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    suffixes = suffixes[:, np.argsort(mixed)]
    # Neighbours are compared word by word, so equal hashes of different suffixes do no harm.
    firsts = np.flatnonzero(np.append(True, (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0)))
    return suffixes[:, firsts], np.diff(np.append(firsts, suffixes.shape[1]))


def _route(suffixes: np.ndarray, hashes: np.ndarray, is_hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the leading words up to the first that isn't hot, and how many before it are."""
    route = np.zeros(suffixes.shape[1], np.int64)
    hot_words = np.zeros(suffixes.shape[1], np.int32)
    going = np.ones(suffixes.shape[1], bool)
    for row in suffixes:
        route = np.where(going, route * 1_000_003 + hashes[row], route)
        going &= is_hot[row]
        hot_words += going
    return route, hot_words


def _frequent_prefixes(
    columns: np.ndarray, weights: np.ndarray, hot_words: np.ndarray, min_count: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Sorts pointers to suffixes by a three-way quicksort and yields each frequent phrase.

    ``columns`` holds the language and then the words of each suffix.  A phrase of hot words
    alone is spread over several tasks: its part here is yielded however small it is.
    """
    parts = [(np.arange(columns.shape[1]), 0)]
    while parts:
        rows, depth = parts.pop()
        # Neither the phrases in this part nor what follows them can be frequent.
        if not len(rows) or (weights[rows].sum() < min_count and hot_words[rows].max() < max(depth, 2)):
            continue
        values = columns[depth, rows]
        pivot = values[len(values) // 2]
        parts += [(rows[values < pivot], depth), (rows[values > pivot], depth)]
        if not pivot:
            continue
        same = rows[values == pivot]
        count = int(weights[same].sum())
        if depth >= 2 and (count >= min_count or hot_words[same[0]] >= depth):
            yield columns[: depth + 1, same[0]], count
        if depth + 1 < len(columns):
            parts.append((same, depth + 1))


def _packed(target: int, lang: str, texts: list[bytes], suffixes: np.ndarray, extra: np.ndarray) -> tuple:
    """Suffixes of one group in a compact form: their words once, and small numbers for each."""
    used, numbers = np.unique(suffixes, return_inverse=True)
    table = np.concatenate([numbers.reshape(suffixes.shape), extra]).astype("<i4")
    # Bytes of equal rank lie together, so the many zeros vanish.
    planes = table.reshape(-1).view(np.uint8).reshape(-1, 4).T.tobytes()
    words = b" ".join(map(texts.__getitem__, used.tolist())).decode()
    return target, lang, words, suffixes.shape[1], pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, n_rows: int, n_suffixes: int) -> np.ndarray:
    planes = pa.decompress(data, decompressed_size=4 * n_rows * n_suffixes, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<i4").reshape(n_rows, n_suffixes)


PACKED = pa.schema([("target", pa.int64()), ("lang", pa.string()), ("words", pa.string()), ("n_suffixes", pa.int64()), ("suffixes", pa.binary())])


def _sorted_counts(rows: pa.Table, min_count: int, max_words: int) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, count`` of the phrases in all packed suffixes of one group."""
    langs = rows["lang"].combine_chunks().dictionary_encode()
    lists = pc.split_pattern(rows["words"].combine_chunks(), " ")
    words = lists.flatten().dictionary_encode()
    numbers, ends = words.indices.to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy())
    columns = np.zeros((max_words + 3, pc.sum(rows["n_suffixes"]).as_py()), np.int32)
    start = 0
    for place, (end, size, data) in enumerate(zip(ends, rows["n_suffixes"].to_pylist(), rows["suffixes"])):
        table = _unpacked(data.as_py(), max_words + 2, size)
        here = numbers[end - len(lists[place]) : end]
        columns[0, start : start + size] = langs.indices[place].as_py() + 1
        columns[1 : max_words + 1, start : start + size] = here[table[:max_words]]
        columns[max_words + 1 :, start : start + size] = table[max_words:]
        start += size
    # The first word of every list is the empty one, which stands for the end of a suffix.
    found: list[tuple[str, str, int]] = []
    for phrase, count in _frequent_prefixes(columns[: max_words + 1], columns[-1].astype(np.int64), columns[-2], min_count):
        text = " ".join(words.dictionary[int(number)].as_py() for number in phrase[1:])
        found.append((langs.dictionary[int(phrase[0]) - 1].as_py(), text, count))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["lang", "phrase", "count"])


def _word_code(word: Column) -> Column:
    return F.crc32(F.concat("lang", F.lit("\t"), word).cast("binary"))


def _pair_places(firsts: np.ndarray, seconds: np.ndarray, n_places: int) -> np.ndarray:
    """The counters or bits of pairs, from the checksums of their words."""
    return (firsts * 1_000_003 + seconds) % n_places


def _high_counters(docs: DataFrame, sketch: np.ndarray, n_counters: int, min_count: int) -> DataFrame:
    """``place`` of each counter whose pairs together are frequent enough."""
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(shared.value)
        for held in _numbered(batches, words):
            numbers = np.concatenate([text for texts in held.values() for text in texts])
            firsts = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
            codes = np.array(words.hashes)[numbers]
            places, times = np.unique(_pair_places(codes[firsts], codes[firsts + 1], n_counters), return_counts=True)
            rows = places // COUNTERS_PER_ROW
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            ends = pa.array(np.append(starts, len(rows)), pa.int32())
            lists = [
                pa.ListArray.from_arrays(ends, pa.array(values))
                for values in ((places % COUNTERS_PER_ROW).astype(np.int16), times.astype(np.int32))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(rows[starts]), *lists], ["row", "places", "times"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, places, times in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if row not in counters:
                    counters[row] = np.zeros(COUNTERS_PER_ROW, np.int64)
                counters[row][places.values.to_numpy()] += times.values.to_numpy()
        for row, counts in counters.items():
            yield pa.RecordBatch.from_arrays([pa.array(row * COUNTERS_PER_ROW + np.flatnonzero(counts >= min_count))], ["place"])

    counted = docs.mapInArrow(count, "row bigint, places array<smallint>, times array<int>")
    return counted.repartition("row").mapInArrow(add, "place bigint")


def _pair_bits(high: DataFrame, n_counters: int) -> np.ndarray:
    """A set of bits, 8 in each byte, in which those of all ``high`` counters are set."""
    n_bits = min(1 << max(high.count() * BITS_PER_PAIR, 1 << 14).bit_length(), MAX_PAIR_BITS, n_counters)
    place = F.col("place") % n_bits + 1
    parts = high.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((n_bits >> 15, 1 << 12), np.uint8)
    for part, held in parts.toLocalIterator():
        bits[part - 1] = np.frombuffer(held, np.uint8)
    return bits.reshape(-1)


def _count_phrases(
    docs: DataFrame, sketch: np.ndarray, pair_bits: np.ndarray, n_words: int, min_count: int, max_words: int
) -> DataFrame:
    """``lang, phrase, count`` of all phrases of two words or more that are frequent enough."""
    spark = docs.sparkSession
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_words // SUFFIXES_PER_GROUP))
    hot_count = n_words // groups
    shared = spark.sparkContext.broadcast((sketch, pair_bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, pair_bits = shared.value
        words = _Words(sketch)
        for held in _numbered(batches, words):
            is_hot, hashes = np.array(words.counts) > hot_count, np.array(words.hashes)
            for lang, numbers in held.items():
                joined = np.concatenate(numbers)
                place = _pair_places(hashes[joined[:-1]], hashes[joined[1:]], 8 * len(pair_bits))
                follows = (pair_bits[place >> 3] >> (place & 7) & 1).astype(bool)
                suffixes = _suffixes(joined, np.append(follows, False), max_words)
                if not suffixes.shape[1]:
                    continue
                suffixes, times = _counted(suffixes)
                route, hot_words = _route(suffixes, hashes, is_hot)
                target = route % groups
                order = np.lexsort((suffixes[1], suffixes[0], target))
                suffixes, extra, target = suffixes[:, order], np.stack([hot_words, times])[:, order], target[order]
                borders = np.flatnonzero(np.diff(target, prepend=-1, append=-1))
                for start, end in zip(borders[:-1], borders[1:]):
                    # An empty suffix comes first, so that number 0 is always the empty word.
                    padded = [np.pad(part[:, start:end], ((0, 0), (1, 0))) for part in (suffixes, extra)]
                    row = _packed(int(target[start]), lang, words.texts, *padded)
                    yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, PACKED)], schema=PACKED)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        for _, group in itertools.groupby(rows, key=lambda row: row.column(0)[0].as_py()):
            yield from _sorted_counts(pa.Table.from_batches(group), min_count, max_words)

    packed = docs.mapInArrow(cut, "target bigint, lang string, words string, n_suffixes bigint, suffixes binary")
    grouped = packed.repartition(groups, "target").sortWithinPartitions("target")
    counted = grouped.mapInArrow(sort, "lang string, phrase string, count bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)


def _score(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of each phrase, at the cut where it scores lowest."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")), " ").alias("tail"),
    )
    heads = parts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = parts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    # Decimals of 38 digits hold the products exactly.
    exact = "cast(a * 1000 as decimal(19, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").withColumn("score", F.expr(exact))
    lowest = F.min(F.struct("score", "cut", "l", "r", "n", "a")).alias("lowest")
    return scored.groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "lowest.*")


def _ranked(phrases: DataFrame, groups: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def find_collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP
) -> DataFrame:
    """The phrases of each language that score highest.

    Texts are lower-cased (A-Z only) and cut at punctuation and line ends; words end at
    blanks and tabs.  A phrase has 2 to ``max_words`` words that follow each other at least
    ``min_count`` times in its language.  With ``a``, ``l`` and ``r`` the counts of a phrase
    and of the two parts of a cut, and ``n`` all words, it scores ``1000 a n / (l r)`` at its
    weakest cut.  Phrases that only occur inside one longer phrase are left out.

    Null texts count as empty, a null language is ``und``, and repeated rows count each
    time.  Returns ``lang, rank, phrase, a, l, r, n, score``; ties are ranked by ``a`` and
    then by phrase.
    """
    folder = new_run_dir(docs.sparkSession, "collocations")
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    counted = texts.mapInArrow(_count_words, "lang string, word string, count bigint")
    words = write_table(counted.groupBy("lang", F.col("word").alias("phrase")).agg(F.sum("count").alias("count")), f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = words.where(F.col("count") >= min_count)

    counter = _word_code(F.col("phrase")) % SKETCH_SIZE
    counters = frequent.groupBy(counter.alias("counter")).agg(F.sum("count").alias("count")).toArrow()
    sketch = np.zeros(SKETCH_SIZE, np.int64)
    sketch[counters["counter"].to_numpy()] = counters["count"].to_numpy()
    n_words = words.agg(F.sum("count")).first()[0] or 0

    n_counters = 1 << max(n_words * PART_OF_COUNT // max(min_count, 1), COUNTERS_PER_ROW - 1).bit_length()
    high = write_table(_high_counters(texts, sketch, n_counters, min_count), f"{folder}/high-counters")
    counted = _count_phrases(texts, sketch, _pair_bits(high, n_counters), n_words, min_count, max_words)
    phrases = write_table(counted, f"{folder}/phrases")
    scored = _score(phrases, frequent.unionByName(phrases), totals)

    # Where a longer phrase is as frequent, so is the one with a single word more.
    more = phrases.where(F.size(F.split("phrase", " ")) > 2)
    inner = F.array(F.regexp_replace("phrase", "^[^ ]+ ", ""), F.regexp_replace("phrase", " [^ ]+$", ""))
    covered = more.select("lang", F.explode(inner).alias("phrase"), F.col("count").alias("a")).distinct()
    open_phrases = scored.join(covered, ["lang", "phrase", "a"], "left_anti")
    # The best of a language are among the best of its shares, so no task ranks all its phrases.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    best = _ranked(open_phrases.withColumn("share", share), ["lang", "share"], top)
    return _ranked(best, ["lang"], top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return find_collocations(read_table(spark, data_dir, "documents"))
