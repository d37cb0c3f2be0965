"""Parse a fitted forest's nodes from ``toDebugString``, the only place PySpark exposes them."""

import re
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel

_TREE_PATTERN = re.compile(r" +Tree (\d+) .*")
_BRANCH_PATTERN = re.compile(
    r"( +)(If|Else) \(feature (\d+) (?:(?:<=|>) (\S+)|.*in \{([01])\.0\})\)"
)
_LEAF_PATTERN = re.compile(r" +Predict: (\d)\.0")


class Split(NamedTuple):
    """One branch of a split on a feature vector element."""

    slot: int
    threshold: float
    above: bool


class Leaf(NamedTuple):
    """A leaf node, numbered from 0 within its tree, and its decision path."""

    tree: int
    number: int
    prediction: int
    path: list[Split]


def read_leaves(forest: RandomForestClassificationModel) -> list[Leaf]:
    """Return all leaves of the forest. Raise ``RuntimeError`` if any node cannot be parsed."""
    leaves: list[Leaf] = []
    path: dict[int, Split] = {}
    tree_index = leaf_offset = num_branches = 0
    for line in forest.toDebugString.splitlines():
        if branch_match := _BRANCH_PATTERN.fullmatch(line):
            indent, keyword, slot, threshold, indicator = branch_match.groups()
            path = {
                depth: split for depth, split in path.items() if depth < len(indent)
            }
            # Features declared as binary split on category (0 or 1) instead of a threshold.
            above = keyword == ("If" if indicator == "1" else "Else")
            path[len(indent)] = Split(int(slot), float(threshold or 0.5), above)
            num_branches += 1
        elif leaf_match := _LEAF_PATTERN.fullmatch(line):
            leaves.append(
                Leaf(
                    tree_index,
                    len(leaves) - leaf_offset,
                    int(leaf_match[1]),
                    list(path.values()),
                )
            )
        elif tree_match := _TREE_PATTERN.fullmatch(line):
            tree_index, leaf_offset, path = int(tree_match[1]), len(leaves), {}
    if (
        len(leaves) + num_branches / 2 != forest.totalNumNodes
        or tree_index + 1 != forest.getNumTrees
    ):
        raise RuntimeError(
            "this version of Spark prints its forests in an unknown form"
        )
    return leaves
