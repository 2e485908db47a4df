"""Per-row feature contributions of a boosted model (path-dependent TreeSHAP).

For one leaf ``l`` reached through the distinct features ``U`` of its path, the model's
expectation given the known features ``S`` weights the leaf value by ``o_j(x)`` for
``j`` in ``S`` (1 when ``x`` follows the path at every split on ``j``) and by ``z_j``
otherwise (the share of training cover that follows the path at those splits). The
Shapley value of feature ``i`` from that leaf is

    v_l (o_i - z_i) sum_k  k! (d-k-1)! / d!  e_k

where ``e_k`` is the degree-k coefficient of the product over the other features of
``(z_j + o_j t)`` and ``d = |U|`` (Lundberg et al., 2018). Paths are padded to the tree
depth with neutral features (``o = z = 1``), which are null players and leave the other
values unchanged, so every leaf of every tree is handled by the same array operations.

The model's trees are converted once into padded leaf arrays and broadcast; rows are
explained in Arrow batches by ``mapInPandas``, so any number of rows can be explained.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.ml.boosting import BoostedModel, Tree
from variantlab.session import ship_package


def leaf_arrays(tree: Tree, depth: int):
    """Padded per-leaf path arrays of one tree."""
    leaves = [i for i in range(len(tree.feature)) if tree.present[i] and tree.feature[i] < 0]
    n = len(leaves)
    value = np.zeros(n)
    path_feat = np.zeros((n, depth), dtype=np.int64)
    path_thr = np.zeros((n, depth))
    path_left = np.ones((n, depth), dtype=bool)
    path_slot = np.full((n, depth), -1, dtype=np.int64)
    slot_feat = np.full((n, depth), -1, dtype=np.int64)
    z = np.ones((n, depth))
    for li, leaf in enumerate(leaves):
        value[li] = tree.value[leaf]
        chain = []
        node = leaf
        while node > 0:
            parent = (node - 1) // 2
            chain.append((parent, node == 2 * parent + 1, node))
            node = parent
        chain.reverse()
        slots: dict[int, int] = {}
        for p, (parent, left, child) in enumerate(chain):
            f = int(tree.feature[parent])
            s = slots.setdefault(f, len(slots))
            path_feat[li, p], path_thr[li, p], path_left[li, p], path_slot[li, p] = f, tree.threshold[parent], left, s
            slot_feat[li, s] = f
            z[li, s] *= tree.cover[child] / tree.cover[parent] if tree.cover[parent] > 0 else 0.0
    return value, path_feat, path_thr, path_left, path_slot, slot_feat, z


def prepare_model(model: BoostedModel) -> list:
    depth = max(1, int(math.log2(len(model.trees[0].feature) + 1)) - 1) if model.trees else 1
    return [leaf_arrays(t, depth) for t in model.trees]


def expected_value(prepared: list, base_margin: float) -> float:
    """The model's output with no feature known: sum of leaf values weighted by cover."""
    return base_margin + float(sum((v * np.prod(z, axis=1)).sum() for v, _, _, _, _, _, z in prepared))


def shap_matrix(prepared: list, x: np.ndarray, n_features: int) -> np.ndarray:
    """Contributions (rows x features) in log-odds for the rows of ``x``."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    for value, path_feat, path_thr, path_left, path_slot, slot_feat, z in prepared:
        n_leaves, depth = path_feat.shape
        if n_leaves == 0:
            continue
        xv = x[:, path_feat]  # n x L x D
        cond = (xv <= path_thr[None, :, :]) == path_left[None, :, :]
        o = np.ones((n, n_leaves, depth))
        leaf_idx = np.arange(n_leaves)
        for p in range(depth):
            valid = path_slot[:, p] >= 0
            if not valid.any():
                continue
            li, s = leaf_idx[valid], path_slot[valid, p]
            o[:, li, s] *= cond[:, valid, p]
        weights = np.array([math.factorial(k) * math.factorial(depth - k - 1) / math.factorial(depth)
                            for k in range(depth)])
        for i in range(depth):
            feat = slot_feat[:, i]
            used = feat >= 0
            if not used.any():
                continue
            coef = np.zeros((n, n_leaves, depth))
            coef[:, :, 0] = 1.0
            for s in range(depth):
                if s == i:
                    continue
                shifted = np.zeros_like(coef)
                shifted[:, :, 1:] = coef[:, :, :-1] * o[:, :, s][:, :, None]
                coef = coef * z[None, :, s][:, :, None] + shifted
            total = coef @ weights  # n x L
            contrib = value[None, :] * (o[:, :, i] - z[None, :, i]) * total
            onehot = np.zeros((n_leaves, n_features))
            onehot[leaf_idx[used], feat[used]] = 1.0
            phi += contrib[:, used] @ onehot[used]
    return phi


def shap_values(model: BoostedModel, rows: DataFrame, id_col: str, names: list[str] | None = None) -> DataFrame:
    """Long table (id, feature, value, shap, base_value) of contributions per row and feature.

    ``names`` are the features' names in the result, by default those of their columns.
    """
    spark = rows.sparkSession
    ship_package(spark)
    prepared = prepare_model(model)
    base = expected_value(prepared, model.base_margin)
    bc = spark.sparkContext.broadcast(prepared)
    feats = list(model.features)
    names = feats if names is None else names

    def explain(batches):
        arrays = bc.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=np.float64)
            phi = shap_matrix(arrays, x, len(feats))
            n = len(pdf)
            yield pd.DataFrame({
                "_id": np.repeat(pdf["_id"].to_numpy(), len(feats)),
                "feature": np.tile(np.array(names, dtype=object), n),
                "value": x.ravel(),
                "shap": phi.ravel(),
            })

    src = rows.select(F.col(id_col).cast("long").alias("_id"), *[F.col(c).cast("double") for c in feats])
    out = src.mapInPandas(explain, "_id bigint, feature string, value double, shap double")
    return out.select(F.col("_id").alias(id_col), "feature", "value", "shap",
                      F.lit(base).alias("base_value"))


def shap_summary(shap: DataFrame, id_col: str, top: int = 15) -> DataFrame:
    """Top features by mean absolute contribution, with their (value, contribution) points.

    The ranking is over one aggregated row per feature; the points are the top
    features' rows, selected by a broadcast semi-join.
    """
    from pyspark.sql import Window

    means = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    order = [F.col("mean_abs_shap").desc(), F.col("feature").asc()]
    head = means.orderBy(*order).limit(top)
    ranked = head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "feature", "mean_abs_shap")
    points = shap.join(F.broadcast(ranked), "feature", "inner")
    return points.select("rank", "feature", "mean_abs_shap", id_col, "value", "shap")
