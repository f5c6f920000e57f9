from __future__ import annotations

import numpy as np
import pytest

from fleetwright.llm import ngrams
from fleetwright.llm.routing import PACKS, ShardRouter
from fleetwright.sources.landing import literal_table


@pytest.mark.parametrize(("shards", "packs"), [(12, 12), (1_200, 35), (120_000, 346)])
def test_packs_per_sender_scale_with_sqrt_of_shard_count(shards, packs):
    keys = np.arange(300_000)
    assert (
        len(ShardRouter.to(shards).parcels(keys % shards, keys[np.newaxis])["pack"])
        == packs
    )


def test_hub_routing_delivers_all_keys_with_fewer_shuffle_records(spark):
    router = ShardRouter(shards=100, per_hub=10, bundle_columns=500)
    num_senders = 50
    batches = [
        router.parcels(keys % 100, keys[np.newaxis])
        for keys in np.split(np.arange(10**4), 50)
    ]
    sent_rows = [row for batch in batches for row in zip(batch["shard"], batch["pack"])]

    routed_rows = router.deliver(
        literal_table(spark, sent_rows, PACKS).coalesce(1)
    ).collect()

    actual = [
        (shard, key)
        for shard, payload in routed_rows
        for key in ngrams.unpack(bytes(payload))[0]
    ]
    assert sorted(actual) == sorted((key % 100, key) for key in range(10**4))
    assert len(sent_rows) + len(routed_rows) < num_senders * router.shards / 5
