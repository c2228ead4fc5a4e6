"""Train boosted trees to detect main text in DOM nodes, and select a connected subtree per page."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from bitsieve.llm.batches import rebatch_by_size
from bitsieve.llm.columns import null_to_empty
from bitsieve.llm.html_text.dom import Nodes
from bitsieve.llm.html_text.features import extract_node_features
from bitsieve.plans.materialize import checkpoint, scratch_path

_HTML_BATCH_BYTES = 2**20
# The training set is small, and each level of each tree runs a Spark job with this many tasks.
_TRAINING_TASKS = 2


@dataclass(frozen=True)
class Forest:
    """Gradient-boosted trees flattened into node arrays. A leaf's children point to the leaf."""

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return half the log odds that each node (a column of ``features``) contains main text."""
        columns = np.arange(features.shape[1])
        margins = np.zeros(features.shape[1])
        for tree_node in self.roots:
            for _ in range(self.depth):
                go_right = (
                    features[self.feature[tree_node], columns]
                    > self.threshold[tree_node]
                )
                tree_node = self.children[2 * tree_node + go_right]
            margins += self.value[tree_node]
        return margins


def fit_extractor(
    examples: DataFrame, num_trees: int = 20, max_depth: int = 6
) -> Forest:
    """Train on a bounded set of ``(html, main_text)`` rows, with blocks separated by blank lines.

    A node is a positive example if any block in its subtree is in the main text. Rows containing
    nulls are dropped, and at least one row must remain.
    """

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _HTML_BATCH_BYTES):
            nodes = Nodes(batch["html"].to_pylist())
            main_blocks = (
                set(text.split("\n\n")) - {""}
                for text in batch["main_text"].to_pylist()
            )
            blocks_by_root = dict(zip(nodes.roots, main_blocks))
            is_main = [
                text in blocks_by_root[root]
                for text, root in zip(nodes.texts, nodes.root)
            ]
            labels = (nodes.below(is_main) > 0).astype(np.float64)
            yield pa.record_batch(
                {"label": labels, "features": list(extract_node_features(nodes).T)}
            )

    # Partition and sort by content so that the same examples always produce the same trees.
    labelled_nodes = (
        examples.select("html", "main_text")
        .dropna()
        .repartitionById(_TRAINING_TASKS, F.hash("html"))
        .sortWithinPartitions("html")
        .mapInArrow(label_nodes, "label double, features array<float>")
    )
    train_df = checkpoint(labelled_nodes).withColumn(
        "features", array_to_vector("features")
    )
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.5, minInstancesPerNode=30
    )
    return _model_to_forest(
        examples.sparkSession, classifier.setSeed(0).fit(train_df), max_depth
    )


def extract_main_text(
    pages: DataFrame, forest: Forest, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each full page's main blocks in order, separated by blank lines.

    Character references are decoded, and each run of whitespace in a block, including ``<br>``,
    collapses to one space. Pages that are null, empty or have no main text yield an empty string.
    Rows are processed independently, without a shuffle.
    """

    @arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        html_batches = (pa.record_batch({"html": batch}) for batch in batches)
        for html_batch in rebatch_by_size(html_batches, _HTML_BATCH_BYTES):
            nodes = Nodes(html_batch["html"].to_pylist())
            content_mask = select_content_nodes(
                nodes, forest.margins(extract_node_features(nodes))
            )
            yield pa.array(nodes.joined(content_mask), pa.string())

    return pages.withColumn("text", extract_text(null_to_empty(html_col)))


def select_content_nodes(nodes: Nodes, margins: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total margin and includes each selected node's ancestors.

    Gains are computed bottom-up as a node's margin plus its children's positive gains. A node is
    selected if it and all its ancestors have a positive gain. This keeps a low-scoring wrapper
    around an article, and drops a high-scoring sentence inside an advert.
    """
    gains = margins.tolist()
    parents = nodes.parent.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    return nodes.above(np.array(gains) <= 0) == 0


def _model_to_forest(
    spark: SparkSession, model: GBTClassificationModel, depth: int
) -> Forest:
    """Save the model and load its trees as arrays, so that tasks can score nodes while parsing."""
    path = scratch_path(spark, "trees")
    model.save(path)
    tree_nodes = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.*",
        "greatest(nodeData.split.featureIndex, 0) AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
    )
    table = tree_nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    tree_ids = table["tree"].to_numpy()
    node_ids = table["id"].to_numpy()
    roots = np.flatnonzero(node_ids == 0)
    children = np.column_stack([table["leftChild"], table["rightChild"]])
    return Forest(
        roots=roots,
        depth=depth,
        feature=table["feature"].to_numpy().astype(np.intp),
        threshold=table["threshold"].to_numpy(),
        children=(
            np.where(children < 0, node_ids[:, None], children) + roots[tree_ids, None]
        ).ravel(),
        value=table["prediction"].to_numpy() * np.array(model.treeWeights)[tree_ids],
    )
