"""Per-feature contributions to a prediction, computed along the trees' decision paths.

Each split changes the expected output from the parent node's mean to the child's. That delta is
attributed to the split feature, so the base value and contributions sum exactly to the prediction.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.models.boosting import FEATURE_VECTOR_COL, SavedModel, feature_vector
from daybeam.models.ensemble import Ensemble, score
from daybeam.operators.joins import skew_safe_left_join, hint_shuffle_join
from daybeam.operators.series import union_batches
from daybeam.schemas import DOUBLE, FEATURES, LONG, STATION_HOUR_KEYS, build_schema
from daybeam.session import materialized

# Additive terms of a prediction: the base value from the root nodes, and one term per feature.
_CONTRIBUTION_COLUMNS = ("base_value", *(f"by_{feature}" for feature in FEATURES))
_LEAF_SCHEMA = build_schema(
    tree=LONG, leaf=LONG, **dict.fromkeys(_CONTRIBUTION_COLUMNS, DOUBLE)
)


def _compute_leaf_contributions(tree: pa.Table) -> pa.Table:
    """Decompose each leaf value into contributions. MLlib numbers nodes and leaves in preorder."""
    nodes = sorted(tree["nodeData"].to_pylist(), key=lambda node: node["id"])
    contributions = np.zeros((len(nodes), len(_CONTRIBUTION_COLUMNS)))
    contributions[0, 0] = nodes[0]["prediction"]
    for node in nodes:
        for child_id in {node["leftChild"], node["rightChild"]} - {-1}:
            delta = nodes[child_id]["prediction"] - node["prediction"]
            contributions[child_id] = contributions[node["id"]]
            contributions[child_id, 1 + node["split"]["featureIndex"]] += delta
    leaf_contributions = contributions[[node["leftChild"] == -1 for node in nodes]]
    key_columns = np.full(
        len(leaf_contributions), tree["treeID"][0].as_py()
    ), np.arange(len(leaf_contributions))
    return pa.table([*key_columns, *leaf_contributions.T], _LEAF_SCHEMA.names)


def _compute_member_contributions(member: SavedModel, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    model = member.load(spark)
    leaves_df = (
        member.node_table(spark)
        .groupBy("treeID")
        .applyInArrow(_compute_leaf_contributions, _LEAF_SCHEMA)
    )
    leaf_indices_df = model.trees.transform(
        df.withColumn(FEATURE_VECTOR_COL, feature_vector()),
        {model.trees.leafCol: "leaves"},
    )
    leaf_indices = vector_to_array(F.col("leaves")).cast("array<long>")
    exploded_leaves = F.posexplode(leaf_indices).alias("tree", "leaf")
    tree_weight = F.lit(model.trees.treeWeights)[F.col("tree")] * model.unit
    return materialized(
        skew_safe_left_join(
            leaf_indices_df.select(*STATION_HOUR_KEYS, exploded_leaves),
            materialized(leaves_df),
            ["tree", "leaf"],
        )
        .groupBy(*STATION_HOUR_KEYS)
        .agg(
            *(
                F.sum(tree_weight * F.col(name)).alias(name)
                for name in _CONTRIBUTION_COLUMNS
            )
        )
    )


def explain(ensemble: Ensemble, df: DataFrame) -> DataFrame:
    """Return each feature's `contribution` to `prediction` minus `base_value`, per station-hour.

    The ensemble must have been fitted with a `folder`, because the saved trees are read as a table.
    """
    scored_df = score(ensemble, df)
    if df.isEmpty():
        explained_df = scored_df.withColumns(
            dict.fromkeys(_CONTRIBUTION_COLUMNS, F.lit(0.0))
        )
    else:
        contributions_df = union_batches(
            *(_compute_member_contributions(member, df) for member in ensemble.members)
        )
        means_df = contributions_df.groupBy(*STATION_HOUR_KEYS).agg(
            *(F.avg(name).alias(name) for name in _CONTRIBUTION_COLUMNS)
        )
        explained_df = scored_df.join(
            hint_shuffle_join(means_df), list(STATION_HOUR_KEYS)
        )
    stack_args = ", ".join(f"'{name}', double({name}), by_{name}" for name in FEATURES)
    unpivot_expr = f"stack({len(FEATURES)}, {stack_args}) AS (feature, feature_value, contribution)"
    return explained_df.selectExpr(
        *STATION_HOUR_KEYS, unpivot_expr, "base_value", "prediction"
    )
