"""Catalogue models: genre effect estimation, score prediction and genre clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.catalog.works import WORK_KEY
from cupel.functions.tags import tag_set
from cupel.operators.clustering import cluster_tag_sets
from cupel.operators.regression import fit_ridge, predict
from cupel.sources.scratch import materialize

HOLDOUT_MODULUS = 5
_SCORE_MODEL_PENALTY = 10.0


def estimate_genre_effects(works: DataFrame) -> DataFrame:
    """Estimate genre effects on score per kind, adjusting for other genres, popularity and year."""
    train_df = works.filter(
        F.col("average_score").isNotNull() & (F.col("popularity") >= 0)
    )
    numeric_features = {
        "log_popularity": F.log1p("popularity"),
        "decades": (F.col("start_year").cast("double") - 2000) / 10,
    }
    model = fit_ridge(
        train_df, F.col("average_score"), numeric_features, F.col("genres"), by=["kind"]
    )
    return model.selectExpr(
        "kind",
        "if(is_tag, 'genre:' || term, term) AS term",
        "coefficient",
        "`rows` AS works",
    )


def predict_scores(works: DataFrame) -> DataFrame:
    """Compute each work's ``predicted_score`` from its kind, genres, format, year and popularity.

    ``role`` marks the split: scored works whose id is a multiple of five form the holdout set.
    """
    split_label = (
        F.when(F.col("average_score").isNull(), "unscored")
        .when(F.col("id") % HOLDOUT_MODULUS == 0, "holdout")
        .otherwise("train")
    )
    # Clamp years so that a mistyped value cannot distort the fit or its own prediction.
    clamped_year = F.least(F.greatest("start_year", F.lit(1900)), F.lit(2030))
    numeric_features = {
        "log_popularity": F.log1p(F.greatest("popularity", F.lit(0))),
        "decades": (clamped_year - 2000) / 10,
    }
    categorical_features = F.array(
        F.concat(F.lit("kind:"), "kind"),
        F.concat(F.lit("format:"), "format"),
        F.when(F.coalesce(F.col("popularity") < 0, F.lit(True)), "popularity:unknown"),
    )
    tags = F.concat(F.array_compact(categorical_features), tag_set(F.col("genres")))

    works = works.withColumn("role", split_label)
    train_df = works.filter("role = 'train'")
    model = fit_ridge(
        train_df,
        F.col("average_score"),
        numeric_features,
        tags,
        penalty=_SCORE_MODEL_PENALTY,
    )
    passthrough_cols = [*WORK_KEY, "average_score", "role"]
    raw_score = F.col("prediction")
    clamped_score = (
        F.when(raw_score < 0, 0.0).when(raw_score > 100, 100.0).otherwise(raw_score)
    )
    predictions_df = predict(works, passthrough_cols, model, numeric_features, tags)
    return predictions_df.select(
        *passthrough_cols, clamped_score.alias("predicted_score")
    )


def holdout_error(predictions_df: DataFrame) -> DataFrame:
    """Return the row count and root mean squared error (RMSE) for the holdout set."""
    error = F.col("predicted_score") - F.col("average_score")
    return predictions_df.filter("role = 'holdout'").agg(
        F.count("*").alias("works"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


def cluster_by_genres(works: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster works by non-empty genre set, returning each one's segment and centroid distance."""
    with_genres_df = works.filter(F.array_size("genres") > 0)
    genre_sets_df = materialize(
        with_genres_df.select(*WORK_KEY, tag_set(F.col("genres")).alias("genres"))
    )
    return cluster_tag_sets(genre_sets_df, "genres", num_clusters).select(
        *WORK_KEY, "segment", "distance"
    )
