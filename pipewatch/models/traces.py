"""Cluster stack traces by root cause."""

import math
from dataclasses import dataclass
from datetime import datetime
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    lit,
    lower,
    regexp_extract_all,
    substring_index,
    unwrap_udt,
)

from pipewatch.folders import cached, materialize
from pipewatch.functions.columns import alias_columns
from pipewatch.functions.text import error_message, mask_particulars
from pipewatch.functions.times import to_timestamp_column
from pipewatch.models.kmeans import fit_kmeans
from pipewatch.operators.joins import lookup
from pipewatch.operators.tasks import filter_failed_jobs
from pipewatch.schemas import INSTANCE_KEY
from pipewatch.settings import LAST_WEEK_START
from pipewatch.sources.inputs import Inputs, Source

# The weight of each feature column in the cosine similarity between two traces.
_FEATURE_WEIGHTS = {"kind": 0.4, "wording": 0.35, "frames": 0.25}
_FEATURES_PER_PART = 1024


def _extract_distinct_words(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}_]{2,}"), 0))


def extract_trace_features(jobs: DataFrame) -> DataFrame:
    """Replace each job's ``error`` with its ``signature`` and three token array columns.

    ``kind`` is the exception's name, ``wording`` the message and ``frames`` the whole trace.
    """
    masked = jobs.select(
        *INSTANCE_KEY,
        "finished_at",
        *alias_columns(
            trace=mask_particulars("error"),
            signature=mask_particulars(error_message("error")),
        ),
    )
    return masked.withColumns(
        {
            "kind": array(substring_index("signature", ":", 1)),
            "wording": _extract_distinct_words(col("signature")),
            "frames": _extract_distinct_words(col("trace")),
        }
    ).drop("trace")


def _build_vectoriser() -> Pipeline:
    """Build a pipeline that outputs weighted unit vectors, down-weighting common frames by IDF."""
    stages = [
        HashingTF(
            inputCol=name,
            outputCol=f"{name}_tf",
            numFeatures=_FEATURES_PER_PART,
            binary=True,
        )
        for name in _FEATURE_WEIGHTS
    ]
    stages.append(IDF(inputCol="frames_tf", outputCol="frames_idf"))
    input_cols = {"kind": "kind_tf", "wording": "wording_tf", "frames": "frames_idf"}
    stages += [
        Normalizer(inputCol=input_cols[name], outputCol=f"{name}_unit")
        for name in _FEATURE_WEIGHTS
    ]
    scale = np.repeat(
        [math.sqrt(weight) for weight in _FEATURE_WEIGHTS.values()], _FEATURES_PER_PART
    )
    stages += [
        VectorAssembler(
            inputCols=[f"{name}_unit" for name in _FEATURE_WEIGHTS], outputCol="parts"
        ),
        ElementwiseProduct(inputCol="parts", outputCol="shared", scalingVec=scale),
        Normalizer(inputCol="shared", outputCol="features"),
    ]
    return Pipeline(stages=stages)


def _merge_similar_clusters(
    unit_centroids: np.ndarray, min_similarity: float
) -> list[int]:
    """Return each centroid's cluster id after average-linkage merging at ``min_similarity``."""
    similarities = unit_centroids @ unit_centroids.T
    clusters = [[index] for index in range(len(unit_centroids))]
    while len(clusters) > 1:
        best_similarity, i, j = max(
            (similarities[np.ix_(clusters[i], clusters[j])].mean(), i, j)
            for i, j in combinations(range(len(clusters)), 2)
        )
        if best_similarity < min_similarity:
            break
        clusters[i] += clusters.pop(j)
    cluster_ids = {
        member: cluster_id
        for cluster_id, cluster in enumerate(clusters)
        for member in cluster
    }
    return [cluster_ids[index] for index in range(len(unit_centroids))]


@dataclass(frozen=True)
class TraceClusters:
    """A fitted clustering model for stack traces.

    The number of root causes is not known in advance, so k-means deliberately over-clusters, and
    similar centroids (``prototypes``) are then merged into one cluster.
    """

    vectoriser: PipelineModel
    kmeans: KMeansModel
    prototypes: DataFrame

    @classmethod
    def learn(
        cls, traces: DataFrame, n_prototypes: int, min_similarity: float
    ) -> "TraceClusters":
        """Fit on traces deduplicated by their tokens, so frequent errors do not mask rare ones."""
        with cached(traces.select(*_FEATURE_WEIGHTS).distinct()) as distinct_traces:
            vectoriser = _build_vectoriser().fit(distinct_traces)
            model = fit_kmeans(
                vectoriser.transform(distinct_traces), n_prototypes, "prototype"
            )
        centroids = np.array(model.clusterCenters())
        unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
        table = pa.table(
            {
                "prototype": pa.array(range(len(unit_centroids)), pa.int32()),
                "cluster_id": pa.array(
                    _merge_similar_clusters(unit_centroids, min_similarity), pa.int32()
                ),
                "direction": list(unit_centroids),
            }
        )
        return cls(vectoriser, model, traces.sparkSession.createDataFrame(table))

    def assign(self, traces: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest prototype, and the cosine ``similarity`` to it."""
        predictions = self.kmeans.transform(self.vectoriser.transform(traces))
        cosine = """aggregate(
            transform(vector.values, (value, at) -> value * direction[nvl(vector.indices[at], at)]),
            0D, (sum, product) -> sum + product)"""
        return (
            predictions.withColumn("vector", unwrap_udt("features"))
            # Safe to broadcast: the prototype count is configured and does not grow with the data.
            .join(broadcast(self.prototypes), "prototype").select(
                *traces.columns, "cluster_id", *alias_columns(similarity=cosine)
            )
        )


def error_trace_clusters(
    spark: SparkSession,
    source: Source,
    *,
    learn_before: datetime = LAST_WEEK_START,
    prototypes: int = 40,
    similarity: float = 0.5,
) -> DataFrame:
    """Cluster stack traces by root cause and assign each failed job to a cluster.

    The model is trained on failures before ``learn_before``, or on all failures if there are none.
    Later failures are flagged ``is_new``. ``is_novel`` is true if a failure's similarity to its
    nearest prototype is below ``similarity``, which suggests an unseen cause; it is null if there
    are no earlier failures to compare with. ``cluster_label`` is the cluster's most frequent
    message.
    """
    jobs = filter_failed_jobs(Inputs(spark, source).job_results)
    traces = extract_trace_features(jobs).dropDuplicates(list(INSTANCE_KEY))
    traces = traces.withColumn(
        "is_new", col("finished_at") >= to_timestamp_column(learn_before)
    )
    traces = materialize(traces, "described-traces")
    history = traces.filter("NOT is_new")
    has_history = not history.isEmpty()
    if traces.isEmpty():
        assigned = traces.withColumns({"cluster_id": lit(0), "similarity": lit(1.0)})
    else:
        training_traces = history if has_history else traces
        assigned = TraceClusters.learn(training_traces, prototypes, similarity).assign(
            traces
        )
    assigned = materialize(assigned.drop(*_FEATURE_WEIGHTS), "assigned-traces")

    labels = (
        assigned.groupBy("cluster_id", "signature")
        .agg(*alias_columns(learned="count_if(NOT is_new)", failures="count(*)"))
        .groupBy("cluster_id")
        .agg(
            *alias_columns(
                cluster_label="max((learned, failures, signature)).signature"
            )
        )
    )
    return lookup(assigned, labels, ["cluster_id"]).selectExpr(
        *INSTANCE_KEY,
        "finished_at",
        "cluster_id",
        "cluster_label",
        "similarity",
        "is_new",
        f"if({has_history}, similarity < {float(similarity)}, NULL) AS is_novel",
    )
