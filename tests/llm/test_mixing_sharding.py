from collections import Counter

import pytest

from traction.llm import mixing, sharding


def ideal_shares(blocks, weights, slots):
    """Blocks due to each source after each slot, when each gets its weight of those that are left."""
    had, out = {s: 0.0 for s in blocks}, []
    for _ in range(slots):
        room = 1.0
        while room > 1e-9:
            live = {s: weights[s] for s in blocks if had[s] < blocks[s] - 1e-9}
            if not live:
                break
            total = sum(live.values())
            part = min([room] + [(blocks[s] - had[s]) * total / w for s, w in live.items()])
            for s, w in live.items():
                had[s] += part * w / total
            room -= part
        out.append(dict(had))
    return out


@pytest.mark.parametrize("blocks,weights", [
    ({"a": 30, "b": 30, "c": 30}, {"a": 0.5, "b": 0.3, "c": 0.2}),
    ({"a": 200, "b": 7, "c": 1, None: 40}, {"a": 1, "b": 1, "c": 0.01, None: 3}),
    ({str(i): 3 + i for i in range(25)}, {str(i): 1 + i % 4 for i in range(25)}),
])
def test_every_source_stays_within_a_block_of_its_share(blocks, weights):
    order = mixing.schedule(blocks, weights)
    assert sorted(order, key=str) == sorted(((s, j) for s, n in blocks.items() for j in range(n)), key=str)
    had = Counter()
    for (source, block), due in zip(order, ideal_shares(blocks, weights, len(order))):
        assert block == had[source]
        had[source] += 1
        assert all(abs(had[s] - due[s]) < 1 + 1e-6 for s in blocks)


def test_mix_keeps_all_rows_and_odd_ones(spark):
    rows = [(i, "word " * (i % 7), f"s{i % 3 * (i % 2)}", 1) for i in range(500)] + [
        (None, None, None, 2), (3, "twice", "s1", 3), (3, "twice", "s1", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_slot int")
    got = mixing.mix(docs, blocks=50)
    assert got.count() == len(rows) and got.columns == ["doc_id", "text", "source", "mix_bytes", "mix_block", "mix_slot"]
    late = mixing.mix(docs, {"s0": 1.0}, blocks=50).groupBy("source").agg({"mix_slot": "min"}).collect()
    assert min(late, key=lambda r: r[1]).source == "s0"
    assert sorted(map(str, mixing.in_mixed_order(docs.drop("mix_slot")).collect())) == sorted(map(str, docs.drop("mix_slot").collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards_are_even_and_numbered_without_gaps(spark):
    rows = [(i, "x" * (i % 50)) for i in range(6000)] + [(None, None), (None, "é"), (1, ""), (1, "")]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 16).collect()
    assert len(got) == len(rows)
    sizes, places = Counter(), {}
    for r in got:
        sizes[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 16
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rebalancing_moves_only_what_it_must(spark, tmp_path):
    loads = {slot: 1 + slot % 9 for slot in range(400)}
    first = sharding.assign_slots(loads, 4, 400)
    grown = sharding.rebalance(first, loads, 5)
    assert all(new in (old, 4) for old, new in zip(first, grown))
    sizes = Counter()
    for slot, shard in enumerate(grown):
        sizes[shard] += loads[slot]
    assert max(sizes.values()) - min(sizes.values()) <= 9
    for version, slot_map in enumerate((first, grown)):
        sharding.save_map(spark, slot_map, version, str(tmp_path / "maps"))
        assert sharding.load_map(spark, version, str(tmp_path / "maps")) == slot_map
