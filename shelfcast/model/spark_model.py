"""Conversion of fitted trees to a Spark ML model for scoring and persistence, via Spark's saved model format."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.model.boosting import ROOT, Bins, Tree, variance
from shelfcast.sources.files import Location
from shelfcast.sources.scratch import scratch_folder, short_lived_scratch

# Later Spark ML versions can read models saved in this version's format.
_FORMAT_VERSION = "4.1.0"
_TREE_METADATA_SCHEMA = "_1 int, _2 string, _3 double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class _LazyGBTRegressionModel(GBTRegressionModel):
    """Wraps individual trees lazily. PySpark's class wraps them on load, which takes thousands of JVM calls."""

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


def load_trees(folder: Location) -> GBTRegressionModel:
    """Load an ensemble saved in Spark ML format."""
    model = _LazyGBTRegressionModel(GBTRegressionModel.read()._jread.load(str(folder)))
    model._transfer_params_from_java()
    return model


def as_spark_model(
    spark: SparkSession, trees: Sequence[Tree], bins: Bins, **params: object
) -> GBTRegressionModel:
    """Convert the ensemble to a Spark ML model with ``params`` as its param map."""
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _nodes(tree, bins, ROOT, 0)
    ]
    tree_metadata = [
        (tree_id, _build_metadata_json("DecisionTreeRegressionModel", {}), tree.weight)
        for tree_id, tree in enumerate(trees)
    ]
    metadata = _build_metadata_json(
        "GBTRegressionModel", params, numFeatures=len(bins.sizes), numTrees=len(trees)
    )
    with short_lived_scratch(spark):
        folder = scratch_folder(spark, "trees")
        (folder / "metadata" / "part-00000").write_bytes(metadata.encode())
        _write(tree_metadata, _TREE_METADATA_SCHEMA, folder / "treesMetadata")
        _write(nodes, _NODE_SCHEMA, folder / "data")
        return load_trees(folder)


def _nodes(tree: Tree, bins: Bins, node: int, start_id: int) -> list[dict]:
    """Flatten a subtree in pre-order with IDs from ``start_id``, merging sibling leaves with equal predictions."""
    totals = tree.totals[node]
    record = {
        "id": start_id,
        "prediction": tree.value(node),
        "impurity": variance(totals),
        "impurityStats": totals,
        "rawCount": int(totals[0]),
        "gain": -1.0,
        "leftChild": -1,
        "rightChild": -1,
        "split": (-1, [], -1),
    }
    if node not in tree.splits:
        return [record]
    left = _nodes(tree, bins, 2 * node, start_id + 1)
    right = _nodes(tree, bins, 2 * node + 1, start_id + 1 + len(left))
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [record | {"prediction": left[0]["prediction"]}]
    feature, split_bin, gain = tree.splits[node]
    split = (feature, [bins.edges[feature][split_bin]], -1)
    record.update(
        gain=gain, leftChild=left[0]["id"], rightChild=right[0]["id"], split=split
    )
    return [record, *left, *right]


def _build_metadata_json(class_name: str, params: dict, **extra_metadata: int) -> str:
    identity = {
        "class": f"org.apache.spark.ml.regression.{class_name}",
        "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
    }
    version_info = {
        "timestamp": time.time_ns() // 1_000_000,
        "sparkVersion": _FORMAT_VERSION,
    }
    return json.dumps(
        {
            **identity,
            **version_info,
            "paramMap": params,
            "defaultParamMap": {},
            **extra_metadata,
        }
    )


def _write(rows: Sequence[tuple], schema_ddl: str, folder: Location) -> None:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    buffer = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        buffer,
    )
    (folder / "part-00000.parquet").write_bytes(buffer.getvalue().to_pybytes())
