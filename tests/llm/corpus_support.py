"""Fixtures and helpers of the corpus tests; import them by name."""

import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    """Folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def table(spark):
    """Build a table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)


def union_find(nodes, links):
    """The smallest node reachable from each node, one link at a time."""
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in nodes}
