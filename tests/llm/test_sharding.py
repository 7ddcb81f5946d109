"""The curve's order and the shards cut from it."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tarmac.llm.sharding import curve_shards, hilbert_index, on_curve, read_shards, write_shards

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, curve string, part int"


def test_the_curve_visits_every_cell_and_only_steps_to_neighbours():
    for dims, bits in ((1, 3), (2, 4), (3, 3), (4, 2)):
        cells = np.stack([a.ravel() for a in np.indices((1 << bits,) * dims)], axis=1)
        order = np.argsort(index := hilbert_index(cells, bits))
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_strings_with_a_long_common_beginning_are_told_apart(spark):
    rows = spark.range(320).selectExpr("concat('https://www.example.org/', id % 16) AS source")
    assert on_curve(rows, ("source",)).select("source", "curve").distinct().groupBy("curve").count().count() == 16


def test_shards_are_even_gapless_and_narrow(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([None, "", "é", "x" * rng.randrange(500)]), rng.choice("abcd"), f"src{rng.randrange(40)}",
             rng.choice([None, rng.randrange(5000)]), "", 1) for i in range(1003)] + [(5, "a", None, None, 1, "", 1)] * 2
    got = curve_shards(spark.createDataFrame(rows, DOCS)).collect()
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in counts.items())
    data = {r[0]: r for r in rows if r[0] != 5}
    for r in got:
        if r.doc_id != 5:
            text = (data[r.doc_id][1] or "").encode()
            assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
    # A filter on any one dimension skips most shards.
    languages = [len({data[r.doc_id][2] for r in got if r.shard == s and r.doc_id != 5}) for s in counts]
    assert sum(languages) < 24 * 2.5
    assert {r.doc_id: (r.shard, r.slot) for r in curve_shards(spark.createDataFrame(rows[:1003], DOCS)).collect()} == {
        r.doc_id: (r.shard, r.slot) for r in curve_shards(spark.createDataFrame(rows[:1003][::-1], DOCS)).collect()}


def test_fewer_rows_than_shards(spark):
    assert curve_shards(spark.createDataFrame([], DOCS)).count() == 0
    got = curve_shards(spark.createDataFrame([(1, None, None, None, None, "", 1)] * 3, DOCS)).collect()
    assert len({r.shard for r in got}) == 3 and {r.slot for r in got} == {0}


def test_shards_hold_whole_rows_and_filters_skip_files(spark, scratch, monkeypatch):
    monkeypatch.setattr("tarmac.llm.sharding.SLICE_BYTES", 2000)
    rng = random.Random(9)
    rows = [(i, rng.choice([None, "é", "x" * rng.randrange(500)]), rng.choice("abcd"), f"src{rng.randrange(40)}",
             rng.randrange(5000), "c", i) for i in range(1500)] + [(None, "same", "a", "src1", 4, "c", 0)] * 200
    docs = spark.createDataFrame(rows, DOCS)
    write_shards(docs, f"{scratch}/shards")
    got = read_shards(spark, f"{scratch}/shards", docs.schema).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter(rows)
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in counts.items())
    files = [pq.ParquetFile(f) for f in Path(scratch, "shards").glob("shard=*/*.parquet")]
    assert len(files) > 2 * 24
    for column, value in ((2, "b"), (4, 2500)):
        ranges = [f.metadata.row_group(0).column(column).statistics for f in files]
        assert sum(r.min <= value <= r.max for r in ranges) < len(files) / 2


def test_columns_named_like_the_result_and_slices_of_even_bytes(spark, monkeypatch):
    monkeypatch.setattr("tarmac.llm.sharding.SLICE_BYTES", 5000)
    monkeypatch.setattr("tarmac.llm.sharding.MAX_SLICES", 40)
    rows = [(i, "x" * (2000 if i % 9 == 0 else 5), "a", i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _curve string, shard int")
    got = curve_shards(docs, 7, ("doc_id",)).collect()
    assert sorted(Counter(r.shard for r in got).values()) == [128] * 3 + [129] * 4
    assert {r.doc_id for r in got} == set(range(900))
