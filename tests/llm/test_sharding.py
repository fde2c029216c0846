import random
import zlib
from collections import Counter, defaultdict

import pytest

from emberline.llm import queries, sharding
from emberline.storage import SharedPath
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return sharding.SlotMapStore(SharedPath(spark, str(tmp_path / "maps")))


def make_corpus(size=3000):
    rng = random.Random(1)
    return [(n, generate_text(rng, rng.randint(5, 60))) for n in range(size)]


def compute_shard_sizes(docs, slot_map):
    sizes = Counter()
    for shard, size in rows_of(
        sharding.assign_shards(docs, slot_map).select("shard", sharding.record_size())
    ):
        sizes[shard] += size
    assert set(sizes) == set(range(slot_map.shards))
    return sorted(sizes.values())


def test_shards_are_balanced_despite_skew_from_duplicates(spark, store):
    rare_duplicates = [(n, "a few copies") for n in range(5000, 5020)]
    docs = make_documents_df(
        spark,
        [
            *make_corpus(),
            *((n, "many copies " * 20) for n in range(3000, 4500)),
            *rare_duplicates,
        ],
    )
    slot_map = sharding.rebalance(docs, store, 8)
    sizes = compute_shard_sizes(docs, slot_map)
    assert sizes[-1] <= 1.01 * sizes[0] and len(slot_map.scattered) == 1
    assert (
        sharding.assign_shards(make_documents_df(spark, rare_duplicates), slot_map)
        .select("shard")
        .distinct()
        .count()
        == 1
    )


def test_rebalance_limits_data_movement_and_retains_all_versions(spark, store):
    docs = make_documents_df(spark, make_corpus())
    eight_shard_map = sharding.rebalance(docs, store, 8)
    assert sharding.rebalance(docs, store, 8) == eight_shard_map
    nine_shard_map = sharding.rebalance(docs, store, 9)
    moved_sizes = rows_of(
        sharding.moved_records(docs, eight_shard_map, nine_shard_map).select(
            sharding.record_size()
        )
    )
    assert (
        sum(size for (size,) in moved_sizes)
        <= 1.1 * sum(compute_shard_sizes(docs, nine_shard_map)) / 9
    )
    three_shard_map = sharding.rebalance(docs, store, 3)
    assert all(
        (sizes := compute_shard_sizes(docs, slot_map))[-1] <= 1.01 * sizes[0]
        for slot_map in (nine_shard_map, three_shard_map)
    )
    assert [store.load(2), store.load(3), store.load()] == [
        eight_shard_map,
        nine_shard_map,
        three_shard_map,
    ]
    with pytest.raises(OSError):
        store.save(nine_shard_map)


def test_edge_case_rows_are_written_and_have_contiguous_positions(
    spark, store, tmp_path
):
    rows = [*make_corpus(200), *make_edge_case_documents(), *[(5, "repeated")] * 100]
    docs = make_documents_df(spark, rows)
    slot_map = sharding.rebalance(docs, store, 4)
    numbered = sharding.with_shard_positions(sharding.assign_shards(docs, slot_map))
    assert_conflicting_columns_preserved(numbered, replaced=["position"])
    ids_by_shard = defaultdict(list)
    for shard, position, doc_id in sorted(
        rows_of(numbered.select("shard", "position", "doc_id"))
    ):
        assert position == len(ids_by_shard[shard])
        ids_by_shard[shard].append(-(2**64) if doc_id is None else doc_id)
    assert all(doc_ids == sorted(doc_ids) for doc_ids in ids_by_shard.values())

    sharding.write_shards(docs, slot_map, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written.select("doc_id", "text"), rows)
    assert_same_rows(
        written.select("doc_id", "shard"), numbered.select("doc_id", "shard")
    )


def test_empty_corpus_keeps_initial_slot_map(spark, store):
    docs = make_documents_df(spark, [])
    slot_map = sharding.rebalance(docs, store, 4)
    assert slot_map == sharding.SlotMap.initial(4)
    assert (
        rows_of(sharding.with_shard_positions(sharding.assign_shards(docs, slot_map)))
        == []
    )


def test_slot_sharding_query_balances_shards_and_colocates_duplicates(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    result = queries.slot_sharding(spark, dataset_dir)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_stored_rows(dataset_dir, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_same_rows(result.select("doc_id", "size", "text_crc32"), expected)
    sizes = [size for _, size in rows_of(result.groupBy("shard").sum("size"))]
    assert len(sizes) == 16 and max(sizes) <= 1.01 * min(sizes)
    assert result.select("text_crc32", "shard").distinct().count() == len(
        {text for _, text in texts}
    )
