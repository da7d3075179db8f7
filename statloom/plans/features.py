"""Jobs that assemble and standardise feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.prepare import assemble_features
from statloom.operators.scaling import ScalingModel, with_zscores
from statloom.plans.registry import job
from statloom.plans.reports import SALES, read_reports
from statloom.plans.sales_relations import MEASURES
from statloom.sources.tables import register_view, read_table


@job
def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each report's measures into a feature vector, or NULL if any is missing."""
    reports = read_reports(spark, data_dir)
    return assemble_features(reports, MEASURES, "features").select("row_id", "features")


@job
def store_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales z-scores within each store, so that stores can be compared."""
    # Null out sales where store_id is NULL, so those rows get no z-score and affect no group's
    # statistics. They can then use a placeholder join key, which avoids a slower null-safe join.
    reports = read_reports(spark, data_dir).withColumns(
        {
            SALES: F.when(F.isnotnull("store_id"), F.col(SALES)),
            "group": F.zeroifnull("store_id"),
        }
    )
    return with_zscores(reports, SALES, ["group"]).select("row_id", "store_id", "z")


@job
def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the sales, customer count and promo flag of reports that have all three.

    The fitted model is registered as the view ``report_scaling_model``.
    """
    output_cols = {SALES: "sales_z", "customer_count": "customer_z", "promo": "promo_z"}
    vectors = assemble_features(
        read_reports(spark, data_dir), list(output_cols), "features"
    )
    model = ScalingModel.fit(vectors, "features")
    register_view(model.to_table(spark), "report_scaling_model")
    scaled_cols = [
        F.col("scaled")[i].alias(name) for i, name in enumerate(output_cols.values())
    ]
    return model.transform(vectors, "features", "scaled").select("row_id", *scaled_cols)


@job
def standard_scale_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each dimension of the embedding vectors.

    The fitted model is registered as the view ``embedding_scaling_model``.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    model = ScalingModel.fit(vectors, "embedding")
    register_view(model.to_table(spark), "embedding_scaling_model")
    return model.transform(vectors, "embedding", "scaled").select("vec_id", "scaled")
