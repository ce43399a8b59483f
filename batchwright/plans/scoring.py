"""Scoring unapproved cases by how likely the client is to approve them.

The label of a live case is whether its key appears in the approval
workbooks. Features come only from the CRM: the case's status, the tags linked
to the case and to its entity (as sparse indicator tokens) and the number of
such links. A logistic regression from Spark ML is trained on every live case
outside the evaluation set (ids divisible by 5); the evaluation set's labels
are only used to measure the area under the ROC curve, written beside the
scores.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.constants import CASE, ENTITY
from batchwright.operators.selection import approval_keys
from batchwright.operators.tags import live_rows, tag_link_join
from batchwright.session import run_dir
from batchwright.sources.tables import CrmTables


def case_features(cases: DataFrame, model_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """``id, case_id, tokens, n_case_links, n_entity_links`` for every live case."""
    live = live_rows(cases).select("id", "case_id", "entity_id", "status")
    case_links = (tag_link_join(model_tags, tags, CASE)
                  .groupBy(F.col("model_id").alias("id"))
                  .agg(F.collect_set(F.concat(F.lit("c:"), F.col("tag_id").cast("string")))
                       .alias("case_tokens"),
                       F.countDistinct("id").cast("double").alias("n_case_links")))
    entity_links = (tag_link_join(model_tags, tags, ENTITY)
                    .groupBy(F.col("model_id").alias("entity_id"))
                    .agg(F.collect_set(F.concat(F.lit("e:"), F.col("tag_id").cast("string")))
                         .alias("entity_tokens"),
                         F.countDistinct("id").cast("double").alias("n_entity_links")))
    empty = F.array().cast("array<string>")
    return (live.join(case_links, "id", "left").join(entity_links, "entity_id", "left")
            .select("id", "case_id",
                    F.concat(F.array(F.concat(F.lit("s:"), F.coalesce("status", F.lit("")))),
                             F.coalesce("case_tokens", empty),
                             F.coalesce("entity_tokens", empty)).alias("tokens"),
                    F.coalesce("n_case_links", F.lit(0.0)).alias("n_case_links"),
                    F.coalesce("n_entity_links", F.lit(0.0)).alias("n_entity_links")))


def is_evaluation(id_col: str = "id") -> F.Column:
    return F.col(id_col) % 5 == 0


def score_cases(cases: DataFrame, model_tags: DataFrame, tags: DataFrame,
                approvals: DataFrame) -> tuple[DataFrame, float]:
    """Scores of every live case and the evaluation area under the ROC curve."""
    labelled = (case_features(cases, model_tags, tags)
                .join(approval_keys(approvals).withColumn("label", F.lit(True)), "case_id",
                      "left")
                .withColumn("label", F.coalesce("label", F.lit(False))))
    labelled = labelled.withColumn("y", F.col("label").cast("double"))
    tokens = labelled.select(F.explode("tokens")).distinct().count()
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="tag_vec", binary=True, minDF=1.0, vocabSize=max(1, tokens)),
        VectorAssembler(inputCols=["tag_vec", "n_case_links", "n_entity_links"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01,
                           elasticNetParam=0.0, maxIter=100),
    ])
    model = pipeline.fit(labelled.where(~is_evaluation()))
    scored = model.transform(labelled).select(
        "id", "case_id", "label", vector_to_array("probability")[1].alias("score"), "y")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y",
                                        metricName="areaUnderROC").evaluate(
        scored.where(is_evaluation()))
    return scored.drop("y"), auc


def approval_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval scores of every live case; the scores and the evaluation area
    under the ROC curve are written to a new folder under the shared folder."""
    t = CrmTables(spark, tables_dir)
    scored, auc = score_cases(t.cases, t.model_tags, t.tags, t.approvals)
    path = run_dir(spark, "approval-propensity")
    scored.write.mode("overwrite").parquet(os.path.join(path, "scores"))
    spark.createDataFrame([("evaluation_auc", float(auc))], "metric string, value double") \
        .write.mode("overwrite").parquet(os.path.join(path, "metrics"))
    return spark.read.parquet(os.path.join(path, "scores"))
