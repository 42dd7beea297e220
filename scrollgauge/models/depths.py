"""Fit models that differ only in maximum tree depth.

A random forest grows level by level, and no split depends on the levels below it. Given the same
data and seed, a shallow forest is therefore a truncation of a deeper one, and needs no further pass
over the data.
"""

from collections.abc import Iterable
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from scrollgauge.models.training import ModelSpec, fit_prepared
from scrollgauge.sources.scratch import create_scratch_folder, scratch_scope

# MLlib may train a wider level in several batches, which changes the feature sampling order.
MAX_SHARED_LEAVES = 10_000

# Field values that mark a node of a saved tree as a leaf.
_LEAF_FIELDS = {"gain": -1.0, "leftChild": -1, "rightChild": -1}


def fit_depths(
    spec: ModelSpec, train_df: DataFrame, depths: Iterable[int]
) -> dict[int, PipelineModel]:
    """Return the :func:`fit_prepared` model for each depth, training shared forest levels once.

    Boosted models share no levels, since each tree is fitted to the errors of the previous ones.
    """
    models = {}
    for depth in sorted(set(depths), reverse=True):
        within_leaf_limit = (
            depth >= 0 and spec.num_trees * 2**depth <= MAX_SHARED_LEAVES
        )
        if models and within_leaf_limit and not spec.boosted:
            models[depth] = _truncate_forest(
                train_df.sparkSession, models[max(models)], depth
            )
        else:
            models[depth] = fit_prepared(replace(spec, max_depth=depth), train_df)
    return models


def _truncate_forest(
    spark: SparkSession, model: PipelineModel, depth: int
) -> PipelineModel:
    """Truncate a forest to ``depth``. Only the saved model exposes internal nodes' class counts."""
    assembler, forest = model.stages
    with scratch_scope(spark):
        model_path = f"{create_scratch_folder(spark)}/forest"
        forest.copy({forest.maxDepth: depth}).save(model_path)
        node_table = spark.read.parquet(f"{model_path}/data").toArrow()
        retained_nodes = []
        for tree_id in range(forest.getNumTrees):
            nodes = node_table.filter(pc.field("treeID") == tree_id)[
                "nodeData"
            ].combine_chunks()
            subtree = _extract_subtree(nodes.sort(by="id"), 0, depth, 0)
            retained_nodes += [
                {"treeID": tree_id, "nodeData": node} for node in subtree
            ]
        truncated_df = spark.createDataFrame(
            pa.Table.from_pylist(retained_nodes, node_table.schema)
        )
        truncated_df.write.mode("overwrite").parquet(f"{model_path}/data")
        return PipelineModel(
            [assembler, RandomForestClassificationModel.load(model_path)]
        )


def _extract_subtree(
    nodes: pa.StructArray, root: int, depth: int, first_id: int
) -> list[dict]:
    """Return a node and ``depth`` levels below it, renumbered in preorder from ``first_id``.

    As in MLlib's pruning after a fit, sibling leaves with the same prediction merge into their parent.
    """
    node = nodes[root].as_py() | {"id": first_id}
    if depth == 0 or node["leftChild"] < 0:
        return [node | _LEAF_FIELDS]
    left = _extract_subtree(nodes, node["leftChild"], depth - 1, first_id + 1)
    right = _extract_subtree(
        nodes, node["rightChild"], depth - 1, first_id + 1 + len(left)
    )
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [node | _LEAF_FIELDS | {"prediction": left[0]["prediction"]}]
    return [
        node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
        *left,
        *right,
    ]
