"""Shards and the filter audit against plain Python, on small tables built here."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from kiln.llm import sharding
from kiln.llm.filter_audit import audit_filters, audited_documents, failure_counts
from kiln.llm.sharding import assign_shards, sharded_documents, write_shards


@pytest.fixture(scope="module")
def mixed(spark):
    # "block", "rank" and "row" clash with names that the operator uses inside.
    rows = [(i, "big" if i % 3 else ("mid" if i % 2 else None), "t", i, i, "x") for i in range(997)]
    rows += rows[:5] + [(7, "big", "other text", 0, 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, block int, rank int, row string")


@pytest.mark.parametrize("block_rows", [100, 100_000])
def test_every_shard_has_the_mixture(spark, mixed, scratch, monkeypatch, block_rows):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    sharded = assign_shards(mixed, 7)
    assert sharded.columns == [*mixed.columns, "shard", "slot"]
    rows = sharded.collect()
    assert Counter(tuple(r)[:6] for r in rows) == Counter(tuple(r) for r in mixed.collect())
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, n in Counter(r.source for r in rows).items():
        for s in range(7):
            share = sum(r.shard == s and r.source == source for r in rows)
            assert abs(share - n * len(slots[s]) / len(rows)) <= 2
    assert rows != assign_shards(mixed, 7, seed=3).collect()
    write_shards(sharded, f"{scratch}/shards", 9)
    assert Counter(map(tuple, spark.read.parquet(f"{scratch}/shards").select(*sharded.columns).collect())) == Counter(
        map(tuple, rows))
    assert assign_shards(mixed.limit(0)).count() == 0
    assert assign_shards(mixed.limit(2)).agg(F.count_distinct("shard")).first()[0] == 2


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    # Made-up texts that fail every mix of filters.
    plain, dull = " ".join(f"w{i}" for i in range(250)), "same word " * 150
    texts = [plain, plain, plain + " X" * 30, dull, dull + "#", "short", "short", "SHORT", "", None, " ", plain + " $",
             dull + " " + "ABC" * 20, "x" * 50_000, plain]
    documents = [(i, t, (None, "web", "book")[i % 3]) for i, t in enumerate(texts)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(texts) - 2)] + [(3, 1, 0)]
    spark.createDataFrame(documents, "doc_id long, text string, source string").withColumn("failed", F.lit("clash")).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, documents, {d: (q, t) for d, q, t in labels}


def test_audit_matches_plain_python(spark, tables):
    folder, documents, labels = tables
    failures, seen = {}, set()
    for doc_id, text, _ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failures[doc_id] = {f for f, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": text in seen}.items() if fails}
        seen.add(text)
    expected, shares = {}, Counter()
    for part in {s or "" for _, _, s in documents}:
        own = [d for d, _, s in documents if (s or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, start=1):
                removed = [d for d in left if f in failures[d]]
                left = [d for d in left if d not in removed]
                shares[part, f] += len(removed)
                expected[part, order, step] = (
                    len(left), len(removed), sum(f in failures[d] for d in own) - len(removed),
                    sum(failures[d] == {f} for d in own), sum(labels.get(d, (0, 0))[0] for d in removed),
                    sum(labels.get(d, (0, 0))[1] for d in removed))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audited_documents(spark, folder).collect()}
    assert got == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_audit_of_repeated_and_missing_rows(spark, tables):
    documents, labels = (spark.read.parquet(f"{tables[0]}/{name}.parquet") for name in ("documents", "labels"))
    assert audit_filters(failure_counts(documents.limit(0), labels)).count() == 0
    first = documents.where("doc_id = 0")
    # The same id twice is no copy; another id is.
    counts = failure_counts(first.unionByName(first).unionByName(documents.where("doc_id = 1")), labels.limit(0))
    assert sorted(tuple(r) for r in counts.collect()) == [("", 0, 2, 0, 0), ("web", 16, 1, 0, 0)]


def test_sharded_documents_report_sizes_and_checksums(spark, tables):
    import zlib
    got = {r.doc_id: (r.size, r.text_crc32, r.law) for r in sharded_documents(spark, tables[0]).collect()}
    assert got == {d: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode()), "rows") for d, t, _ in tables[1]}
