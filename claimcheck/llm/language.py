"""Language identification with high-dimensional letter vectors.

Each letter has a fixed random vector of +1 and -1.  Rotating the vectors of
three neighbouring letters by their place and multiplying them gives the
vector of a trigram; the sum over a text's trigrams is its profile.  Profiles
of labelled texts add up to one prototype for each language, and a document
gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.llm.arrays import limit_batches, slices, text_bytes

DIMENSIONS = 512
LETTERS = 64
SEED = 7
UNKNOWN = "und"
TEXTS_AT_ONCE = 256
BYTES_AT_ONCE = 1 << 20


def _letter_table() -> np.ndarray:
    """Symbol of each character up to U+FFFF: 0 for all but letters.

    a-z have symbols of their own in either case; the other letters share the
    remaining ones by the rest of their lower-case code point.
    """
    table = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return table


_LETTER_TABLE = _letter_table()


def letter_vectors(dimensions: int = DIMENSIONS) -> np.ndarray:
    return np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (LETTERS, dimensions))


def symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letter symbols of all texts in a row, and the text each belongs to.

    Runs of other characters become one 0, and each text begins and ends with
    one, so a trigram never spans two words unseen or two texts.
    """
    data, offsets = text_bytes(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    heads = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    out = np.zeros(len(codes) + len(column) + 1, np.uint8)
    text = np.repeat(np.arange(len(column)), np.diff(heads))
    found = _LETTER_TABLE[np.minimum(codes, 0xFFFF)]
    beyond = np.flatnonzero(codes >= 1 << 16)
    found[beyond] = [(LETTERS - 1) * chr(c).isalpha() for c in codes[beyond].tolist()]
    out[np.arange(len(codes)) + text + 1] = found
    owner = np.repeat(np.arange(len(column)), np.diff(heads) + 1)
    owner = np.r_[owner, len(column) - 1] if len(column) else owner
    keep = np.r_[True, (out[1:] > 0) | (out[:-1] > 0)]
    return out[keep], owner[keep]


def profiles(column: pa.Array, letters: np.ndarray) -> np.ndarray:
    """Profile of each text; all zero without letters."""
    out = np.zeros((len(column), letters.shape[1]), np.float32)
    found, owner = symbols(column)
    if len(found) < 3:
        return out
    grams = (found[:-2].astype(np.int64) * LETTERS + found[1:-1]) * LETTERS + found[2:]
    inner = found[1:-1] > 0
    grams, owner = grams[inner], owner[1:-1][inner]
    place = np.zeros(LETTERS ** 3, np.int64)
    place[grams] = 1
    kinds = np.flatnonzero(place)
    if not len(kinds):
        return out
    place[kinds] = np.arange(len(kinds))
    place = place[grams]
    first, second, third = kinds // LETTERS ** 2, kinds // LETTERS % LETTERS, kinds % LETTERS
    vectors = (np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second]
               * letters[third]).astype(np.float32)
    for low in range(0, len(column), TEXTS_AT_ONCE):
        rows = min(TEXTS_AT_ONCE, len(column) - low)
        lo, hi = np.searchsorted(owner, [low, low + rows])
        counts = np.bincount((owner[lo:hi] - low) * len(kinds) + place[lo:hi], minlength=rows * len(kinds))
        out[low:low + rows] = counts.reshape(rows, -1).astype(np.float32) @ vectors
    return out


def learn_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One vector for each language in ``docs`` (text, lang).

    Every text counts with the same weight.  Each task returns one sum for
    each language it meets, so what is gathered is as small as the list of
    languages.  Rows without a language or without letters teach nothing.
    """
    letters = letter_vectors(dimensions)

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, limit=BYTES_AT_ONCE):
            found = profiles(batch.column("text"), letters)
            length = np.linalg.norm(found, axis=1, keepdims=True)
            found = found / np.maximum(length, 1)
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + found[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()],
                                                         pa.list_(pa.float64()))], ["lang", "sum"])

    parts = (limit_batches(docs).filter("lang is not null").select("text", F.col("lang").cast("string"))
             .mapInArrow(bundled, "lang string, sum array<double>"))
    total = (parts.select("lang", F.posexplode("sum").alias("at", "value"))
             .groupBy("lang", "at").agg(F.sum("value").alias("value"))
             .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("sum")))
    out = {r.lang: np.array([x.value for x in r["sum"]]) for r in total.orderBy("lang").collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in out.items() if v.any()}


def language_of(prototypes: dict[str, np.ndarray]):
    """A function of a text column that gives struct(lang, score).

    The score is the cosine, at least 0.  ``und`` with score 0 stands for
    texts without letters (null and empty ones too), and for all texts if
    nothing was learned; of equal cosines the first language by name wins.
    The function counts as nondeterministic, which keeps Spark from working a
    language out twice where a filter on it follows.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names] or np.zeros((1, DIMENSIONS)), np.float32)
    letters = letter_vectors(matrix.shape[1])

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])], limit=BYTES_AT_ONCE):
            found = profiles(batch.column("text"), letters)
            length = np.linalg.norm(found, axis=1)
            cosine = found @ matrix.T / np.maximum(length, 1)[:, None]
            known = (length > 0) & (len(names) > 0)
            langs += [names[b] if k else UNKNOWN for b, k in zip(cosine.argmax(axis=1), known)]
            scores += np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0).astype(float).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return predict.asNondeterministic()


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """The quarter of documents kept for measuring accuracy."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document.

    Prototypes come from the rows of ``docs`` that have a language and aren't
    held out; the prediction itself sees the text alone.
    """
    predict = language_of(learn_prototypes(docs.filter(~held_out())))
    return (limit_batches(docs).select("doc_id", held_out().alias("held_out"), predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
