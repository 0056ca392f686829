"""Connected components take few rounds, however long the chain."""

from __future__ import annotations

import random

from shelfmark.operators import components


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    writes = []
    write = components.written
    monkeypatch.setattr(components, "written", lambda df: writes.append(1) or write(df))
    random.seed(1)
    nodes = random.sample(range(5000), 1001)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(6000, 6001), (7000, 7000)], "a long, b long")
    found = dict(map(tuple, components.connected_components(links).collect()))
    assert found == dict.fromkeys(nodes, min(nodes)) | {6000: 6000, 6001: 6000}
    assert (len(writes) - 2) / 3 <= 20
