"""Source mixing: targets by hand, exact totals and an even order."""

import re
from collections import Counter, defaultdict

import pytest

from lakekit.llm.source_mix import document_mix, mix_sources, mixed_documents, schedule, source_targets


def test_targets_by_hand():
    assert source_targets({"b": 100, "a": 100, None: 100}) == pytest.approx({"a": 200, "b": 500 / 3, None: 250 / 3})
    assert source_targets({}) == {} and source_targets({"a": 0}) == {"a": 0}
    sizes = {f"s{i}": (i * 7919) % 1000 + 1 for i in range(50)}
    targets = source_targets(sizes)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)


def test_whole_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    words = {r.doc_id: len(re.findall("[^\x20\x09-\x0d]+", r.text or "")) for r in rows}
    got = document_mix(spark, small_dir).collect()
    assert sorted(got) == sorted(document_mix(spark, small_dir).collect())
    assert {r.doc_id: r["size"] for r in got} == words and len(got) == len(rows)
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_mix_reads_each_word_equally_often_and_in_even_order(spark):
    rows = [(i, "w " * (i % 50), "abc"[i % 3], 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    known, mix = mix_sources(docs, block_words=100)
    source = {r.row: r.source for r in known.collect()}
    pieces = sorted(mix.collect())
    reads = defaultdict(Counter)
    for p in pieces:
        reads[p.row].update(range(p.from_word, p.to_word))
    assert all(set(c.values()) <= {1, 2} for c in reads.values())
    done, total = Counter(), Counter()
    for p in pieces:
        total[source[p.row]] += p.to_word - p.from_word
    for p in pieces:
        done[source[p.row]] += p.to_word - p.from_word
        share = sum(done.values()) / sum(total.values())
        assert all(abs(done[s] - share * total[s]) < 600 for s in total)


def test_schedule_counts_slots_of_each_source(spark):
    slots = sorted(schedule(spark, [5, 2, 1], 200_000).collect())
    seen = Counter()
    for s in slots:
        assert s.rank == seen[s.source_no]
        seen[s.source_no] += 1
    assert len(slots) == 200_000 and all(abs(seen[i] - 25_000 * w) < 10 for i, w in enumerate((5, 2, 1)))


def test_odd_rows(spark):
    rows = [(1, "a b", None), (1, "a b", None), (None, "c", "x"), (2, None, "x"), (2, None, "x"), (3, "", "only empty"), (4, "long " * 30_000, "x")]
    got = sorted(mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect(), key=str)
    assert sorted(r["size"] for r in got) == [0, 0, 0, 1, 2, 2, 30_000]
    assert all(r.taken <= 2 * r["size"] for r in got)
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed_documents(empty).collect() == []
