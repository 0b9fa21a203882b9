import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from searchtide.llm import queries
from searchtide.llm.sharding import (
    assign_shards,
    largest_differencing,
    text_digest,
    text_size,
    write_shards,
)
from tests.llm.support import EDGE_CASE_DOCS, make_docs_df, stored_rows
from tests.support import assert_same_rows, rows_of


def check_shard_loads(rows):
    """Validate ``(text, size, shard, slot)`` rows and return the sorted shard sizes in bytes."""
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_text = {}
    for text, size, shard, slot in rows:
        assert size == len((text or "").encode()) + 1
        assert shard_by_text.setdefault(text, shard) == shard
        loads[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads.values())


def run_sharding(docs_df, num_shards, **options):
    sharded_df = assign_shards(
        docs_df, num_shards, size=text_size(), group=text_digest(), **options
    )
    return rows_of(sharded_df.select("doc_id", "text", "size", "shard", "slot"))


def test_largest_differencing_matches_textbook_partitions():
    for num_shards, expected in ((2, [14, 16]), (3, [8, 11, 11])):
        sizes, loads = [8, 7, 6, 5, 4], [0] * num_shards
        for size, shard in zip(sizes, largest_differencing(sizes, loads)):
            loads[shard] += size
        assert sorted(loads) == expected


def test_query_balances_bytes(spark, sample_dir):
    texts = dict(stored_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in rows)
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    loads = check_shard_loads(
        (texts[row.doc_id], row.size, row.shard, row.slot) for row in rows
    )
    assert len(loads) == 16 and loads[-1] <= 1.001 * loads[0]


def test_balances_skewed_groups_regardless_of_input_order(spark):
    rng = random.Random(0)
    rows = [(i, str(i) + "x" * rng.randrange(400)) for i in range(3000)]
    rows += [(i, "copy " * 10) for i in range(3000, 4500)]
    rows += [(5000, "y" * 90_000), (5001, "z" * 20_000), *EDGE_CASE_DOCS]
    assignments = run_sharding(make_docs_df(spark, rows), 8, block_groups=700)
    assert_same_rows([row[:2] for row in assignments], rows)
    loads = check_shard_loads(row[1:] for row in assignments)
    assert len(loads) == 8 and loads[-1] <= 1.001 * loads[0]
    assert_same_rows(
        run_sharding(make_docs_df(spark, rows[::-1]), 8, block_groups=700), assignments
    )


def test_oversized_group_gets_dedicated_shard(spark):
    rows = [(i, str(i) * 5) for i in range(400)] + [(400, "x" * 1_000_000)]
    *others, largest = check_shard_loads(
        row[1:] for row in run_sharding(make_docs_df(spark, rows), 4, block_groups=150)
    )
    assert largest == 1_000_001 and others[-1] - others[0] <= 20


def test_manifest_files_cover_each_shard_in_slot_order(spark, tmp_path):
    rows = [(i, f"text {i} " * (i % 9)) for i in range(600)] + EDGE_CASE_DOCS
    sharded_df = assign_shards(
        make_docs_df(spark, rows), 3, size=text_size(), group=text_digest()
    )
    manifest_df = write_shards(sharded_df, str(tmp_path), file_bytes=3000).sort(
        "shard", "first_slot"
    )
    written_rows = []
    rows_per_shard = Counter()
    files = rows_of(manifest_df)
    for shard, file, first_slot, count, size in files:
        table = pq.ParquetFile(tmp_path / "rows" / file).read().to_pydict()
        assert first_slot == rows_per_shard[shard] and size == sum(table["size"])
        assert table["slot"] == list(range(first_slot, first_slot + count))
        rows_per_shard[shard] += count
        written_rows += zip(table["doc_id"], table["text"])
    assert len(files) > 2 * len(rows_per_shard) == 6
    assert_same_rows(written_rows, rows)


def test_empty_table(spark, tmp_path):
    sharded_df = assign_shards(
        make_docs_df(spark, []), 16, size=text_size(), group=text_digest()
    )
    assert (
        sharded_df.collect() == write_shards(sharded_df, str(tmp_path)).collect() == []
    )
