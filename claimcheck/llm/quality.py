"""Quality rules for documents: counts over words and lines, and perplexity.

A modified Kneser-Ney model over characters is counted by Spark over all
documents and kept as sorted hash arrays.  Each language has a band of usual
perplexities; documents above it (noise) or below it (repetition) are rejected.
Characters instead of words keep the model's size bounded by its alphabet and
give rare words a fair score.

Characters hardly see the order of words, so Spark also counts all pairs of
successive words, rare ones too, and compares how often other texts have a pair
in its order and reversed.  In prose most pairs are more usual as they stand; in
shuffled words neither order is.  Documents far below the usual go as well.
The table of pairs grows with the documents and is never held in one place:
the texts' pairs are sent to where they are counted, and sums come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.llm.arrays import SPACES, Words, find_words, limit_batches, mix, range_hashes, slices, text_bytes
from claimcheck.session import materialize

ORDER = 3
SYMBOL_BITS = 7
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Texts with more symbols for each word teach the model nothing.
MAX_SYMBOLS = 0.1
#: Half width of a language's band, in robust standard deviations, and its
#: least value in nats a character.
BAND = 12.0
LEAST_BAND = 0.12
#: How far the gain by word order may lie below a language's median, in robust
#: standard deviations.
ORDER_BAND = 6.0
#: Texts whose word pairs are sent together, by their number and their words.
CHUNK_TEXTS = 1 << 13
CHUNK_WORDS = 1 << 22
#: Bits of hash that tell pairs apart: of three billion different ones, some 60 couples coincide.
PAIR_BITS = 56
#: Words whose pairs are counted in one place, on average.
PLACE_WORDS = 1 << 21

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"[#*$%&|<>]"[1:-1])] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the same value occurs elsewhere with the same owner, and not first."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros((2, len(keys)), bool)
    out[0, order[1:][same]] = out[0, order[:-1][same]] = True
    out[1, order[1:][same]] = True
    return out


def text_counts(column: pa.Array, words: Words | None = None) -> dict[str, np.ndarray]:
    """Each text's words, their characters, symbols, repeated lines and words.

    A line counts as repeated if an earlier one of the text equals it, a word
    if it lies in three successive words that the text has twice or more.
    ``words`` are those of the column, if they were found before.
    """
    data, offsets = text_bytes(column)
    texts = len(column)

    def total(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(marks)][offsets])

    words = words or find_words(data, offsets)
    inside = ~SPACES[data]
    begin = np.zeros(len(data), bool)
    begin[1:] = data[:-1] == 0x0A
    begin[offsets[:-1][np.diff(offsets) > 0]] = True
    begin = np.flatnonzero(begin)
    end = np.r_[begin[1:], len(data)][:len(begin)]
    end = end - (data[end - 1] == 0x0A) if len(end) else end
    held = np.r_[0, np.cumsum(inside)]
    full = held[end] > held[begin]
    begin, end = begin[full], end[full]
    owner = np.searchsorted(offsets, begin, "right") - 1
    later = _repeats(owner, range_hashes(data, begin, end))[1]

    covered = np.zeros(len(words.text), bool)
    if len(covered) > 2:
        three = mix(mix(words.hash[:-2] + np.uint64(1)) + mix(words.hash[1:-1] + np.uint64(2)) + words.hash[2:])
        whole = np.flatnonzero(words.text[:-2] == words.text[2:])
        again = whole[_repeats(words.text[whole], three[whole])[0]]
        for step in range(3):
            covered[again + step] = True
    return {"n_words": np.bincount(words.text, minlength=texts),
            "word_chars": total(inside & ((data & 0xC0) != 0x80)), "n_symbols": total(SYMBOLS[data]),
            "n_dup_lines": np.bincount(owner[later], minlength=texts),
            "n_repeat_words": np.bincount(words.text[covered], minlength=texts)}


def fails_base(counts: dict) -> np.ndarray | Column:
    """Too few words, or too many of them in repeated runs."""
    return (counts["n_words"] < MIN_WORDS) | (counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])


def _symbol_table() -> np.ndarray:
    """Symbol of each character up to U+FFFF.

    White space is 1, digits are 2, ASCII letters count in lower case and other
    ASCII characters each for themselves; the rest share 30 symbols.
    """
    table = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        low = ord(char.lower()[0])
        table[code] = 1 if char.isspace() else 2 if char.isdigit() else low if 32 < low < 128 else 3 + low % 30
    return table


_SYMBOL_TABLE = _symbol_table()


def grams(column: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of all texts in a row, and the text each belongs to.

    Every text is led by ``order - 1`` zeros, so its first characters count too.
    """
    data, offsets = text_bytes(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    size = np.diff(np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets])
    owner = np.repeat(np.arange(len(column)), size)
    line = np.zeros(len(codes) + (order - 1) * len(column), np.int64)
    at = np.arange(len(codes)) + (order - 1) * (owner + 1)
    line[at] = _SYMBOL_TABLE[np.minimum(codes, 0xFFFF)]
    packed = np.zeros(len(codes), np.int64)
    for back in range(order - 1, -1, -1):
        packed = packed << SYMBOL_BITS | line[at - back]
    return packed, owner


def is_prose(counts: dict) -> np.ndarray | Column:
    """Whether a text may teach what is usual: a model that had learned noise would find it usual."""
    return ~fails_base(counts) & (counts["n_symbols"] <= MAX_SYMBOLS * counts["n_words"])


def count_grams(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, n) over the characters of all prose in ``docs``; each task counts its own first.

    The row with gram -1 has the number of words of all texts.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n_words = np.zeros(1 << SYMBOL_BITS * order, np.int64), 0
        for batch in slices(batches):
            counts = text_counts(batch.column("text"))
            packed, owner = grams(batch.column("text"), order)
            total += np.bincount(packed[is_prose(counts)[owner]], minlength=len(total))
            n_words += int(counts["n_words"].sum())
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, seen]), pa.array(np.r_[n_words, total[seen]])], ["gram", "n"])

    return (limit_batches(docs).select("text").mapInArrow(counted, "gram bigint, n bigint")
            .groupBy("gram").agg(F.sum("n").alias("n")))


class LanguageModel(NamedTuple):
    """Sorted hashes of the n-grams of all orders, with log probability and the
    log weight that a context leaves to shorter ones."""

    hashes: np.ndarray
    log_prob: np.ndarray
    log_rest: np.ndarray
    order: int

    def find(self, packed: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        keys = _gram_hash(packed, order)
        place = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return place, self.hashes[place] == keys

    def score(self, packed: np.ndarray) -> np.ndarray:
        """Log probability of each n-gram's last symbol after the others."""
        out, open_ = np.zeros(len(packed)), np.ones(len(packed), bool)
        for order in range(self.order, 0, -1):
            place, found = self.find(packed & (1 << SYMBOL_BITS * order) - 1, order)
            found &= self.log_prob[place] > -np.inf
            done = open_ & found
            out[done] += self.log_prob[place[done]]
            open_ &= ~found
            context = (packed & (1 << SYMBOL_BITS * order) - 1) >> SYMBOL_BITS
            place, found = self.find(context, order - 1)
            out += np.where(open_ & found, self.log_rest[place], 0)
        return out - open_ * SYMBOL_BITS * np.log(2)


def _gram_hash(packed: np.ndarray, order: int) -> np.ndarray:
    return mix(packed.astype(np.uint64) + np.uint64((order + 1) << 56))


def kneser_ney(packed: np.ndarray, counts: np.ndarray, order: int = ORDER) -> LanguageModel:
    """Interpolated modified Kneser-Ney from the counts of the longest n-grams.

    Shorter n-grams count the symbols they were seen after.  Each order has
    three discounts, for n-grams seen once, twice and more often.
    """
    levels = [(packed, counts)]
    for size in range(order - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] & (1 << SYMBOL_BITS * size) - 1, return_counts=True))
    below, below_prob = np.zeros(1, np.int64), np.full(1, 2.0 ** -SYMBOL_BITS)
    hashes, probs, rests = [], [], []
    for size, (gram, count) in enumerate(reversed(levels), 1):
        once = [max(1, int((count == k).sum())) for k in (1, 2, 3, 4)]
        share = once[0] / (once[0] + 2 * once[1])
        discount = np.clip([k - (k + 1) * share * once[k] / once[k - 1] for k in (1, 2, 3)], 0.1, [0.9, 1.8, 2.7])
        less = np.minimum(discount[np.minimum(count, 3) - 1], count)
        context, which = np.unique(gram >> SYMBOL_BITS, return_inverse=True)
        total = np.bincount(which, count)
        rest = np.bincount(which, less) / total
        lower = below_prob[np.searchsorted(below, gram & (1 << SYMBOL_BITS * (size - 1)) - 1)]
        prob = (count - less) / total[which] + rest[which] * lower
        hashes += [_gram_hash(gram, size), _gram_hash(context, size - 1)]
        probs += [np.log(prob), np.full(len(context), np.nan)]
        rests += [np.full(len(gram), np.nan), np.log(rest)]
        below, below_prob = gram, prob
    keys, place = np.unique(np.concatenate(hashes), return_inverse=True)
    log_prob, log_rest = np.full(len(keys), -np.inf), np.zeros(len(keys))
    for target, values in ((log_prob, np.concatenate(probs)), (log_rest, np.concatenate(rests))):
        given = ~np.isnan(values)
        target[place[given]] = values[given]
    return LanguageModel(keys, log_prob, log_rest, order)


def train_model(docs: DataFrame, order: int = ORDER) -> tuple[LanguageModel, int]:
    """Model of the characters of all prose in ``docs``, and the number of words of all texts.

    It has at most 2 ** (SYMBOL_BITS * order) longest n-grams.
    """
    table = count_grams(docs, order).toArrow().sort_by("gram")
    gram, n = table.column("gram").to_numpy(), table.column("n").to_numpy()
    n_words = int(n[gram < 0].sum())
    gram, n = gram[gram >= 0], n[gram >= 0]
    if not len(gram):
        return LanguageModel(np.zeros(1, np.uint64), np.zeros(1), np.zeros(1), order), n_words
    return kneser_ney(gram, n, order), n_words


def word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each two successive words of a text that differ: a hash that is the same
    for both orders, which order it is, and the text."""
    first, second = words.hash[:-1], words.hash[1:]
    held = (words.text[:-1] == words.text[1:]) & (first != second)
    first, second = first[held], second[held]
    pairs = mix(np.minimum(first, second) + mix(np.maximum(first, second))) >> np.uint64(64 - PAIR_BITS)
    return pairs, first > second, words.text[1:][held]


def _to_bytes(values: np.ndarray) -> bytes:
    """Compressed, all first bytes before all second ones and so on, which makes sorted values small."""
    data = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _send_pairs(pairs: np.ndarray, uses: np.ndarray, places: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(place, steps between different pairs, uses) of a chunk's pairs; a pair's first use is odd."""
    order = np.argsort(pairs, kind="stable")
    pairs, uses = pairs[order], uses[order]
    first = np.r_[True, pairs[1:] != pairs[:-1]][:len(pairs)]
    uses |= first
    width = (1 << PAIR_BITS) // places + 1
    ends = np.searchsorted(pairs, np.arange(places + 1, dtype=np.uint64) * np.uint64(width))
    for place in np.flatnonzero(np.diff(ends)):
        here = slice(ends[place], ends[place + 1])
        yield int(place), _to_bytes(np.diff(pairs[here][first[here]], prepend=np.uint64(0))), _to_bytes(uses[here])


def _compare_orders(table: pa.Table) -> pa.Table:
    """Sum up, for each text, how much more usual its pairs are than the reversed ones.

    ``table`` has all uses of the pairs of one place.  A text's own uses don't
    count for it, and pairs that no other text has say nothing.  Only one
    chunk's uses are unpacked at a time, as a pair may be in most texts.
    """
    passing = table.filter(table.column("docs").is_valid())
    sent = table.filter(table.column("docs").is_null())
    if not sent.num_rows:
        return passing
    pairs = [np.cumsum(_from_bytes(keys.as_py(), np.uint64)) for keys in sent.column("keys")]

    def uses(row: int) -> tuple[np.ndarray, ...]:
        flags = _from_bytes(sent.column("values")[row].as_py(), np.uint16)
        return np.cumsum(flags & 1, dtype=np.int64) - 1, flags >> 1 & 1, flags >> 2 & 1, flags >> 3

    counts = []
    for row, held in enumerate(pairs):
        pair, turned, teaches, _ = uses(row)
        counts.append(np.bincount(2 * pair + turned, teaches, minlength=2 * len(held)).reshape(-1, 2))
    kinds, which = np.unique(np.concatenate(pairs), return_inverse=True)
    counts = np.concatenate(counts)
    total = np.stack([np.bincount(which, counts[:, side], minlength=len(kinds)) for side in (0, 1)], axis=1)
    ends, texts, sums = np.cumsum([0, *map(len, pairs)]), [], []
    for row in range(len(pairs)):
        pair, turned, teaches, text = uses(row)
        run = np.cumsum(np.r_[False, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])])
        own = np.bincount(2 * run + turned, teaches, minlength=2 * len(run)).reshape(-1, 2)
        others = total[which[ends[row]:ends[row + 1]]][pair] - own[run]
        known = others.any(axis=1)
        ratio = np.log1p(others[:, 0]) - np.log1p(others[:, 1])
        n = np.bincount(text[known])
        gain = np.bincount(text[known], np.where(turned, -ratio, ratio)[known])
        at = np.flatnonzero(n)
        texts.append(_to_bytes(at.astype(np.uint16)))
        sums.append(_to_bytes(np.r_[n[at].astype(np.uint32), gain[at].astype(np.float32).view(np.uint32)]))
    answers = pa.table([sent.column("chunk"), sent.column("place"), sent.column("docs"), pa.array(texts, pa.binary()),
                        pa.array(sums, pa.binary())], table.schema.names)
    return pa.concat_tables([passing, answers.cast(passing.schema)])


def _add_gains(table: pa.Table) -> pa.Table:
    """A chunk's documents with the sums that came back for them."""
    table = table.sort_by("place")
    docs = pa.ipc.open_stream(table.column("docs").drop_null()[0].as_py()).read_all()
    known, gain = np.zeros(docs.num_rows, np.int64), np.zeros(docs.num_rows)
    answers = table.filter(table.column("docs").is_null())
    for texts, sums in zip(answers.column("keys"), answers.column("values")):
        at, (n, more) = _from_bytes(texts.as_py(), np.uint16), _from_bytes(sums.as_py(), np.uint32).reshape(2, -1)
        known[at] += n
        gain[at] += more.view(np.float32)
    return (docs.append_column("n_known_pairs", pa.array(known))
            .append_column("order_gain", pa.array(gain / np.maximum(known, 1), mask=known == 0)))


def measure(docs: DataFrame, model: LanguageModel, n_words: int) -> DataFrame:
    """(doc_id, lang, counts, log_perplexity, n_known_pairs, order_gain) of every document.

    log_perplexity is in nats a character.  n_known_pairs counts the successive
    words that other texts have too, in either order.  order_gain is by how many
    nats these pairs are more usual than the reversed ones, on average; null
    without such pairs.  Texts that fail the base rules are rejected anyway, so
    their pairs aren't looked up.  ``n_words`` of all texts tells over how many
    places the pairs are spread.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    places = 1 + n_words // PLACE_WORDS
    schema = T.StructType([docs.schema["doc_id"], docs.schema["lang"], *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("log_perplexity", T.DoubleType()), T.StructField("n_known_pairs", T.LongType()),
                           T.StructField("order_gain", T.DoubleType())])
    parts = "chunk bigint, place int, docs binary, keys binary, values binary"

    def packed(chunk: int, rows: list[pa.RecordBatch], pairs: list[np.ndarray], uses: list[np.ndarray]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows[0].schema) as stream:
            for batch in rows:
                stream.write_batch(batch)
        sent = [(chunk % places, sink.getvalue().to_pybytes(), None, None),
                *((place, None, *data) for place, *data in _send_pairs(np.concatenate(pairs), np.concatenate(uses), places))]
        place, *data = zip(*sent)
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk] * len(sent), pa.int64()), pa.array(place, pa.int32()), *[pa.array(d, pa.binary()) for d in data]],
            ["chunk", "place", "docs", "keys", "values"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, chunk = shared.value, TaskContext.get().partitionId() << 32
        rows, pairs, uses, texts, held = [], [], [], 0, 0
        for batch in slices(batches):
            column = batch.column("text")
            if rows and (texts + len(column) > CHUNK_TEXTS or held > CHUNK_WORDS):
                yield packed(chunk, rows, pairs, uses)
                chunk, rows, pairs, uses, texts, held = chunk + 1, [], [], [], 0, 0
            words = find_words(*text_bytes(column))
            counts = text_counts(column, words)
            loss = -_means(model, *grams(column, model.order), len(column))
            rows.append(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *[pa.array(counts[c].astype(np.int64)) for c in COUNTS],
                 pa.array(loss)], schema.names[:-2]))
            pair, turned, text = word_pairs(words)
            judged = ~fails_base(counts)[text]
            pairs.append(pair[judged])
            uses.append((texts + text << 3 | is_prose(counts)[text] << 2 | turned << 1)[judged].astype(np.uint16))
            texts, held = texts + len(column), held + len(pairs[-1])
        if rows:
            yield packed(chunk, rows, pairs, uses)

    return (limit_batches(docs).select("doc_id", "lang", "text").mapInArrow(measured, parts)
            .groupBy("place").applyInArrow(_compare_orders, parts)
            .groupBy("chunk").applyInArrow(_add_gains, schema))


def _means(model: LanguageModel, packed: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Mean log probability of each text's n-grams; equal ones are looked up once."""
    kinds, which = np.unique(packed, return_inverse=True)
    return (np.bincount(owner, model.score(kinds)[which], minlength=texts)
            / np.maximum(np.bincount(owner, minlength=texts), 1))


def judge_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, kept, log_perplexity, order_gain) of every document.

    base_failed marks texts of fewer than 50 words, or with over half of their
    words in repeated runs.  The others are kept if their perplexity lies in
    the band of their language (the median of its documents, give or take BAND
    robust deviations) and their words aren't in a much less usual order than
    others': order_gain may lie ORDER_BAND deviations below the median, and
    more in texts with fewer known pairs than the median, where chance weighs
    more; without known pairs it isn't judged.  Documents without a language form a group of their own; null and
    empty texts fail for want of words.
    """
    found = materialize(measure(docs, *train_model(docs)).withColumn(
        "base_failed", fails_base({c: F.col(c) for c in COUNTS})))
    usual = found.filter(~F.col("base_failed"))

    def median(value: Column | str, name: str) -> Column:
        return F.percentile_approx(value, 0.5, 10000).alias(name)

    # both tables have one row for each language; once written, Spark sees that they fit a broadcast
    middle = materialize(usual.groupBy(F.col("lang").alias("of")).agg(
        median("log_perplexity", "middle"), median("order_gain", "middle_gain"), median("n_known_pairs", "middle_pairs")))
    spread = materialize(
        usual.join(middle, F.col("lang").eqNullSafe(F.col("of"))).groupBy(*middle.columns)
        .agg(median(F.abs(F.col("log_perplexity") - F.col("middle")), "spread"),
             median(F.abs(F.col("order_gain") - F.col("middle_gain")), "spread_gain")))
    width = F.greatest(BAND * 1.4826 * F.col("spread"), F.lit(LEAST_BAND))
    chance = F.greatest(F.lit(1.0), F.sqrt(F.col("middle_pairs") / F.greatest(F.lit(1), "n_known_pairs")))
    below = F.greatest(ORDER_BAND * 1.4826 * F.col("spread_gain") * chance, F.lit(LEAST_BAND))
    inside = ((F.abs(F.col("log_perplexity") - F.col("middle")) <= width)
              & F.coalesce(F.col("order_gain") >= F.col("middle_gain") - below, F.lit(True)))
    return (found.join(spread, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
                    "log_perplexity", "order_gain"))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
