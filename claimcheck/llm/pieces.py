"""SentencePiece encoding and decoding with a relational lattice.

The frequent words of the corpus become a dictionary.  All their substrings of
bounded length are joined to the piece table, the matches are grouped by word,
and a fold over each group finds the word's pieces.  Byte-pair models define
an encoding by the order of merges, not by the best total score, so the fold
merges the best-ranked pair until none is left; the ids equal those of the
reference encoder.  Documents are then encoded by looking words up in the
dictionary; the long tail of rare words is merged in place by the same rule.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from claimcheck.llm.arrays import limit_batches, range_hashes, slices, text_bytes
from claimcheck.session import materialize

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Most words that the dictionary may hold; it is sent to every task.
DICTIONARY_WORDS = 1 << 19
#: Longest word for the lattice, whose fold takes time with the cube of the length;
#: longer ones (texts without spaces, encoded data) are merged in place.
LATTICE_CHARS = 64
#: Slices of text whose word counts a task adds up before it hands them on, and
#: the rows that it hands on at once.
MERGED_SLICES = 32
MERGED_ROWS = 20_000


class Model(NamedTuple):
    """Pieces of a byte-pair model, with plain spaces; lower ranks merge first."""

    ranks: dict[str, tuple[float, int]]
    bytes_from: int
    spellings: list[bytes]


def read_model(path: str) -> Model:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
    byte_ids = [i for i in range(size) if model.is_byte(i)]
    if len(byte_ids) != 256 or byte_ids[-1] - byte_ids[0] != 255:
        raise ValueError("the model needs one piece for each byte")
    ranks, spellings = {}, []
    for i in range(size):
        piece = model.id_to_piece(i).replace(SPACE, " ")
        if i in range(byte_ids[0], byte_ids[-1] + 1):
            spellings.append(bytes([i - byte_ids[0]]))
        elif special[i]:
            spellings.append(b"")
        else:
            if " " in piece.lstrip(" ") or "\n" in piece:
                raise ValueError(f"piece {piece!r} spans two words")
            ranks[piece] = -model.get_score(i), i
            spellings.append(piece.encode())
    return Model(ranks, byte_ids[0], spellings)


def merge_word(word: str, model: Model) -> list[int]:
    """Ids of a word's pieces; characters without a piece become bytes.

    The pair of neighbours that makes the best-ranked piece is merged first,
    the leftmost of equal ones, until no pair makes a piece.
    """
    rank = model.ranks.get
    parts = list(word)
    before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    merges = [(rank(pair), at, pair) for at, pair in enumerate(map("".join, zip(parts, parts[1:]))) if pair in model.ranks]
    heapify(merges)
    while merges:
        _, at, pair = heappop(merges)
        right = after[at]
        if right == len(parts) or not parts[at] or parts[at] + parts[right] != pair:
            continue  # one of the two has been merged otherwise
        parts[at], parts[right], after[at] = pair, "", after[right]
        if after[at] < len(parts):
            before[after[at]] = at
        for left in (before[at], at):
            if left >= 0 and after[left] < len(parts) and (pair := parts[left] + parts[after[left]]) in model.ranks:
                heappush(merges, (rank(pair), left, pair))
    return [i for p in parts for i in ([model.ranks[p][1]] if p in model.ranks else
                                       [model.bytes_from + b for b in p.encode()])]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes, where each text ends, where each word begins, and its hash.

    Every text but an empty one is led by a space.  A word is a run of spaces
    with the characters after it; line ends stand alone.  No piece spans two.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    lead = pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string())
    data, offsets = text_bytes(pc.binary_join_element_wise(lead, texts, pa.scalar("", pa.large_string())))
    space, line = data == 0x20, data == 0x0A
    begins = line.copy()
    begins[1:] |= (space[1:] & ~space[:-1]) | line[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    begin = np.flatnonzero(begins)
    return data, offsets, begin, range_hashes(data, begin, np.r_[begin[1:], len(data)][:len(begin)])


def take_runs(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs values[first:first + size], one after the other."""
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return values[np.repeat(first, size) + step]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) over the whole texts of ``docs``; each task counts its own first."""

    def merged(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        words = pa.Table.from_batches(held).group_by("word", use_threads=False).aggregate([("count", "sum")])
        return words.rename_columns(["word", "count"]).to_batches(MERGED_ROWS)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in slices(batches):
            data, _, begin, hashes = split_words(batch.column("text"))
            _, one, count = np.unique(hashes, return_index=True, return_counts=True)
            size = np.r_[begin[1:], len(data)][one] - begin[one]
            words = pa.LargeStringArray.from_buffers(
                len(one), pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int64)),
                pa.py_buffer(take_runs(data, begin[one], size)))
            held.append(pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(count)], ["word", "count"]))
            if len(held) == MERGED_SLICES:
                yield from merged(held)
                held = []
        if held:
            yield from merged(held)

    return (limit_batches(docs).select("text").mapInArrow(counted, "word string, count bigint")
            .groupBy("word").agg(F.sum("count").alias("count")))


def frequent_words(docs: DataFrame, most: int = DICTIONARY_WORDS) -> DataFrame:
    """The words of up to LATTICE_CHARS characters seen most often, at most
    ``most``, counted over all documents.

    All words above a count are taken; the count is the lowest one that keeps
    the bound.
    """
    counted = materialize(count_words(docs).filter(F.length("word") <= LATTICE_CHARS))
    kinds = counted.groupBy("count").agg(F.count("*").alias("words"))
    least = (kinds.withColumn("above", F.sum("words").over(Window.orderBy(F.desc("count"))))
             .filter(F.col("above") <= most).agg(F.min("count").alias("least")))
    return counted.join(F.broadcast(least), F.col("count") >= F.col("least")).select("word")


def encode_words(words: DataFrame, model: Model) -> DataFrame:
    """(word, ids) of distinct words made of characters that have a piece.

    The words are dealt out before they are exploded, so their edges stay
    where they are and only whole words cross the network.
    """
    spark = words.sparkSession
    pieces = spark.createDataFrame([(p, float(r), i) for p, (r, i) in model.ranks.items()],
                                   "piece string, rank double, id int")
    longest = max(map(len, model.ranks))
    words = words.repartition(4 * spark.sparkContext.defaultParallelism, "word")
    ends = F.expr(f"explode(sequence(start + 1, least(start + {longest}, length(word))))")
    edges = (words.select("word", F.expr("explode(sequence(0, length(word) - 1))").alias("start"))
             .select("word", "start", ends.alias("end"))
             .withColumn("piece", F.expr("substring(word, start + 1, end - start)"))
             .join(F.broadcast(pieces), "piece"))
    lattice = edges.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("rank", "start", "end", "id"))).alias("edges"),
        F.count_if(F.col("end") - F.col("start") == 1).alias("known")).filter("known = length(word)")
    # cuts are the borders of the current parts; an edge over exactly two of them is a merge
    merge = ("filter(merges, e -> try_element_at(cuts, array_position(cuts, e.start)::int + 2) = e.end "
             "and array_contains(cuts, e.start))")
    fold = ("aggregate(sequence(1, length(word)), sequence(0, length(word)), (cuts, step) -> "
            f"coalesce(get(transform(slice({merge}, 1, 1), e -> "
            "filter(cuts, c -> c <= e.start or c >= e.end)), 0), cuts))")
    return (lattice.withColumn("merges", F.expr("filter(edges, e -> e.end - e.start > 1)"))
            .withColumn("cuts", F.expr(fold))
            .select("word", F.expr("transform(filter(array_sort(edges, (a, b) -> a.start - b.start), e -> "
                                   "try_element_at(cuts, array_position(cuts, e.start)::int + 1) = e.end "
                                   "and array_contains(cuts, e.start)), e -> e.id)").alias("ids")))


class Dictionary:
    """Encoded words as sorted hashes with runs of ids."""

    def __init__(self, words: pa.Table):
        words = words.combine_chunks()
        spelled = words.column("word").combine_chunks() if words.num_rows else pa.array([], pa.string())
        data, offsets = text_bytes(spelled)
        hashes = range_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        lists = words.column("ids").combine_chunks() if words.num_rows else pa.array([], pa.list_(pa.int32()))
        bounds = np.asarray(lists.offsets, np.int64)
        self.first, self.size = bounds[:-1][order], np.diff(bounds)[order]
        self.ids = np.asarray(lists.values, np.int32)


def encode_column(texts: pa.Array, model: Model, dictionary: Dictionary) -> pa.ListArray:
    """Ids of each text; null and empty texts have none."""
    data, offsets, begin, hashes = split_words(texts)
    end = np.r_[begin[1:], len(data)][:len(begin)]
    known, ids = dictionary.hashes, dictionary.ids
    place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    found = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
    first, size = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
    first[found], size[found] = dictionary.first[place[found]], dictionary.size[place[found]]
    rare = np.flatnonzero(~found)
    if len(rare):
        _, one, which = np.unique(hashes[rare], return_index=True, return_inverse=True)
        runs = [merge_word(data[begin[i]:end[i]].tobytes().decode(), model) for i in rare[one]]
        sizes = np.array([len(r) for r in runs])
        first[rare] = (len(ids) + np.cumsum(sizes) - sizes)[which]
        size[rare] = sizes[which]
        ids = np.concatenate([ids, np.concatenate(runs).astype(np.int32)])
    ends = np.r_[0, np.cumsum(size)][np.searchsorted(begin, offsets)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(take_runs(ids, first, size)))


def decode_column(ids: pa.ListArray, model: Model) -> pa.Array:
    """Text of each list of ids, without the space that encoding puts in front."""
    sizes = np.array([len(s) for s in model.spellings])
    starts, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(model.spellings), np.uint8)
    flat, bounds = np.asarray(ids.flatten()), np.asarray(ids.offsets, np.int64)
    flat_sizes = sizes[flat]
    data = take_runs(letters, starts[flat], flat_sizes)
    ends = np.r_[0, np.cumsum(flat_sizes)][bounds - bounds[0]]
    whole = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))
    return pc.utf8_slice_codeunits(whole, 1).cast(pa.string())


def encode_and_decode(docs: DataFrame, model_path: str,
                      dictionary_words: int = DICTIONARY_WORDS) -> DataFrame:
    """(doc_id, ids, n_ids, text) of every document; text is decoded from the ids.

    Decoding gives every text back exactly, null as empty.  The model's sign
    for a space is itself written as bytes, so it comes back as well.
    """
    spark = docs.sparkSession
    model = read_model(model_path)
    words = encode_words(frequent_words(docs, dictionary_words), model).toArrow()
    shared = spark.sparkContext.broadcast((model, Dictionary(words)))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("n_ids", T.LongType()), T.StructField("text", T.StringType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = encode_column(batch.column("text"), *shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pc.list_value_length(ids).cast(pa.int64()),
                 decode_column(ids, shared.value[0])], schema.names)

    return limit_batches(docs).select("doc_id", "text").mapInArrow(encoded, schema)


def piece_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them.

    The model is read from the folder named by TOKENIZER_DIR.
    """
    return encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                             os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
