"""The trail of model decisions: by which model, on which version of an application, and whether the
decision has gone stale since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairspark.functions import nan_to_null, yes_no_label
from fairspark.operators.full_profile import cell_text

#: Columns whose change does not make a decision stale: when a version came, and the outcome.
NOT_DECIDED_ON = ("ingested_at", "loan_status")


def decision_trail(scores: DataFrame, models: DataFrame, applications: DataFrame) -> DataFrame:
    """One row per score_id, with the version of the application that it was made on.

    `version_at` is the last version that had come when the score was made; `stale` tells whether the
    current version differs from it in what a decision rests on. Both are null if no version had come;
    `outcome` is null, too, for an unknown application. `replaced_by` is the next score of the same
    application and model. Versions and scores of an application are sorted together once, so no score
    is joined to all versions.
    """
    content = F.md5(F.to_json(F.array(*[cell_text(f) for f in applications.schema.fields if f.name not in NOT_DECIDED_ON])))
    version = F.struct(F.col("ingested_at").alias("at"), content.alias("content"), yes_no_label("loan_status").alias("outcome"))
    versions = applications.select("application_id", version.alias("version")).dropDuplicates(["application_id", "version"])
    made = scores.dropDuplicates(["score_id"]).select(
        "application_id", "score_id", "model_id", "scored_at", nan_to_null("score").alias("score"), "decision"
    )
    events = versions.unionByName(made, allowMissingColumns=True)
    both = Window.partitionBy("application_id")
    # a version that comes at the moment of a score counts for it
    so_far = both.orderBy(F.coalesce("version.at", "scored_at"), F.col("version").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    next_one = Window.partitionBy("application_id", "model_id").orderBy("scored_at", "score_id")
    x = (
        events.withColumn("then", F.last("version", ignorenulls=True).over(so_far))
        .withColumn("later_versions", F.count("version").over(both) - F.count("version").over(so_far))
        .withColumn("now", F.max("version").over(both))
        .where("score_id IS NOT NULL")
        .withColumn("replaced_by", F.lead("score_id").over(next_one))
    )
    # the model registry is a handful of rows
    x = x.join(F.broadcast(models.select("model_id", "model_version", "trained_at")), "model_id", "left")
    return x.select(
        "score_id", "application_id", "model_id", "model_version", "scored_at", "score", "decision",
        (F.col("scored_at") < F.col("trained_at")).alias("before_training"),
        F.col("then.at").alias("version_at"), "later_versions",
        (F.col("then.content") != F.col("now.content")).alias("stale"), "replaced_by", F.col("now.outcome").alias("outcome"),
    )
