"""Fitted decision trees and forests as SQL conditions, to explain them and to score rows without the model."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

RULE_COLUMNS = "tree int, leaf int, condition string, chance double"


def number_or_zero_sql(column: str) -> str:
    """A column as a number, with 0 for null, NaN and text that is none; plain enough for other SQL engines too."""
    return f"coalesce(nullif(try_cast({column} AS DOUBLE), CAST('NaN' AS DOUBLE)), 0e0)"


def _bounds(path: dict[int, tuple[float, float]], value: Callable[[int], str]) -> str:
    """All splits on the way to a leaf as one range for each feature."""
    number = lambda x: repr(x) if "e" in repr(x) else f"{x!r}e0"
    parts = []
    for slot, (low, high) in sorted(path.items()):
        if low > float("-inf"):
            parts.append(f"{value(slot)} > {number(low)}")
        if high < float("inf"):
            parts.append(f"{value(slot)} <= {number(high)}")
    return " AND ".join(parts) or "true"


def _leaves(root, value: Callable[[int], str], chance_of: int | None) -> Iterator[tuple[str, float]]:
    """Condition and chance of each leaf, from left to right."""
    waiting = [(root, {})]
    while waiting:
        node, path = waiting.pop()
        if node.subtreeDepth() == 0:
            counts = list(node.impurityStats().stats())
            share = counts[chance_of] / sum(counts) if chance_of is not None and chance_of < len(counts) else 0.0
            yield _bounds(path, value), share
            continue
        slot, cut = node.split().featureIndex(), node.split().threshold()
        low, high = path.get(slot, (float("-inf"), float("inf")))
        waiting.append((node.rightChild(), path | {slot: (max(low, cut), high)}))
        waiting.append((node.leftChild(), path | {slot: (low, min(high, cut))}))


def tree_rules(spark: SparkSession, model, columns: Sequence[str], class_index: int | None = 1,
               value: Callable[[str], str] = number_or_zero_sql) -> DataFrame:
    """One row for each leaf of a fitted tree or forest: tree, leaf, condition, chance.

    For any row of the table exactly one condition of each tree holds, and the mean chance of
    the conditions that hold is the model's probability of class ``class_index`` (None: a
    class that the training rows lacked, whose chance is 0).  ``columns`` names the column
    behind each feature, and ``value`` turns it into a number in SQL.  The features must be
    continuous.  The result is as large as the model, not the table.
    """
    trees = model._java_obj.trees() if hasattr(model, "getNumTrees") else [model._java_obj]
    rows = [(number, leaf, condition, float(chance)) for number, tree in enumerate(trees)
            for leaf, (condition, chance) in enumerate(_leaves(tree.rootNode(), lambda slot: value(columns[slot]), class_index))]
    return spark.createDataFrame(rows, RULE_COLUMNS)
