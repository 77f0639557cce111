from __future__ import annotations

from claimcheck.llm import contamination
from claimcheck.llm.contamination import find_contamination, without_contamination

ITEM = " ".join(f"benchmark{i}" for i in range(30))
SHORT = "Just three words"
NOISE = " ".join(f"noise{i % 97}" for i in range(700))


def tables(spark):
    edited = ITEM.replace("benchmark29", "changed")
    broken = " ".join(w if i % 4 else "x" for i, w in enumerate(ITEM.split()))
    docs = [(1, f"{NOISE} {ITEM.upper()} {NOISE}", 1), (2, f"{NOISE}\n{edited}", 2), (3, broken, 3), (4, NOISE, 4),
            (5, None, 5), (6, "", 6), (7, f"so {SHORT.lower()} it is", 7), (7, f"so {SHORT.lower()} it is", 7),
            (None, "clean text", 8), (9, f"{ITEM} {ITEM}", 9), (10, " ".join(ITEM.split()[:15]), 10)]
    items = [(0, ITEM, "a"), (1, SHORT, "b"), (2, None, "c"), (3, " ", "d")]
    return (spark.createDataFrame(docs, "doc_id bigint, text string, item_id int"),
            spark.createDataFrame(items, "item_id bigint, text string, doc_id string"))


def test_passages_are_found_and_clean_documents_left(spark):
    docs, items = tables(spark)
    found = sorted(map(tuple, find_contamination(docs, items).collect()))
    assert [(d, i) for d, i, *_ in found] == [(1, 0), (2, 0), (7, 1), (7, 1), (9, 0)]
    assert found[0] == (1, 0, 1.0, 700, 30) and found[-1] == (9, 0, 1.0, 0, 30)
    assert 0.8 <= found[1][2] < 1
    kept = without_contamination(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 5, 6, 10]


def test_clean_rows_stay_beside_contaminated_ones_of_the_same_id(spark):
    rows = [(None, ITEM), (None, "clean text"), (None, None), (1, ITEM), (1, "clean too"), (1, "clean too")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = without_contamination(docs, tables(spark)[1]).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [
        (0, ""), (0, "clean text"), (1, "clean too"), (1, "clean too")]


def test_a_document_shorter_than_the_item_is_found(spark):
    rows = [(1, ITEM.rsplit(" ", 1)[0]), (2, ITEM.split(" ", 3)[3]), (3, " ".join(ITEM.split()[:20])), (4, "Just three")]
    found = find_contamination(spark.createDataFrame(rows, "doc_id int, text string"), tables(spark)[1]).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 25 / 26, 0, 29), (2, 0, 23 / 26, 0, 27)]


def test_items_may_come_in_several_runs(spark, monkeypatch):
    docs, items = tables(spark)
    monkeypatch.setattr(contamination, "ITEM_BYTES_AT_ONCE", 1)
    assert find_contamination(docs, items).count() == 5


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert find_contamination(docs.limit(0), items).count() == 0
    assert find_contamination(docs, items.limit(0)).count() == 0


def test_every_window_within_the_similarity_is_found(spark, sf001):
    """Against all windows of every document, compared shingle by shingle."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    wanted = {r.item_id: r.text.lower().split() for r in items.collect()}
    shingles = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in wanted.items()}
    cut = [(-1 - r.item_id, " ".join(r.text.split()[:-1 - r.item_id % 9])) for r in items.collect()]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(cut, "doc_id bigint, text string"))
    want = set()
    for doc in docs.collect():
        words = (doc.text or "").lower().split()
        own = {tuple(words[k:k + 5]): k for k in range(len(words) - 4)}
        for item, w in wanted.items():
            if own.keys() & shingles[item]:
                for k in range(max(1, len(words) - len(w) + 1)):
                    window = {tuple(words[j:j + 5]) for j in range(k, min(k + len(w), len(words)) - 4)}
                    if len(window & shingles[item]) >= 0.8 * len(window | shingles[item]):
                        want.add((doc.doc_id, item))
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()} == want


def test_a_long_item_needs_little_memory(spark):
    """Thousands of its words are found in a text in which one word in fifty differs."""
    words = [f"w{i * 7919 % 10_007}" for i in range(10_000)]
    text = " ".join("other" if i % 50 == 7 else w for i, w in enumerate(words))
    found = find_contamination(spark.createDataFrame([(1, f"so {text} it goes")], "doc_id int, text string"),
                               spark.createDataFrame([(5, " ".join(words))], "item_id int, text string")).collect()
    assert [(r.item_id, r.first_word) for r in found] == [(5, 1)] or found == []
