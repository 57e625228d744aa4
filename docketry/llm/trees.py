"""Fitted Spark ML regression trees as plain values and as column expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE = re.compile(r"( *)(?:(If|Else) \(feature (\d+) (?:<=|>) (\S+)\)|Predict: (\S+))$")


@dataclass(frozen=True)
class Node:
    """A leaf with a value, or a split: ``below`` where feature <= threshold, else ``above``."""

    value: float = 0.0
    feature: int = -1
    threshold: float = 0.0
    below: Node | None = None
    above: Node | None = None


def trees_of(forest) -> list[Node]:
    """The trees of a fitted forest or boosted ensemble of regression trees."""
    return [_parse([m for m in map(_LINE.match, tree.toDebugString.splitlines()) if m]) for tree in forest.trees]


def _parse(lines: list[re.Match]) -> Node:
    head = lines[0]
    if head[5]:
        return Node(value=float(head[5]))
    other = next(k for k, m in enumerate(lines) if m[2] == "Else" and m[1] == head[1])
    return Node(feature=int(head[3]), threshold=float(head[4]), below=_parse(lines[1:other]), above=_parse(lines[other + 1:]))


def tree_value(node: Node, features: list[Column]) -> Column:
    """The value of the leaf that a row falls into."""
    if node.below is None:
        return F.lit(node.value)
    return (F.when(features[node.feature] <= node.threshold, tree_value(node.below, features))
            .otherwise(tree_value(node.above, features)))


def paths(node: Node, before: tuple = ()) -> list[tuple]:
    """Every path from the root to another node, as (feature, is above, threshold) conditions."""
    if node.below is None:
        return [before] if before else []
    return ([before] if before else []) + [
        path for side, above in ((node.below, False), (node.above, True))
        for path in paths(side, (*before, (node.feature, above, node.threshold)))]
