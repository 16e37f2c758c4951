"""Director, writer and performer analytics built from the raw crew, credit and name dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.text import id_list, is_known
from cupel.operators.graphs import bipartite_distances, page_rank
from cupel.operators.joins import skew_join
from cupel.operators.ranking import top_per_group
from cupel.sources.scratch import materialize
from cupel.titles.lookups import (
    highest_ratings,
    series_episodes,
    min_label_per_key,
    with_label,
)

PERFORMER_CATEGORIES = ("actor", "actress", "self")


def director_stats(
    episode: DataFrame, crew: DataFrame, ratings: DataFrame, names: DataFrame
) -> DataFrame:
    """Return each episode director's name, episode and series counts, and rating statistics."""
    director_id = F.explode(id_list(F.col("directors"))).alias("director_id")
    episode_directors = crew.select(
        F.col("tconst").alias("episode_id"), director_id
    ).distinct()
    episodes = skew_join(
        series_episodes(episode), highest_ratings(ratings), "episode_id", "left"
    )
    stats = (
        skew_join(episodes, episode_directors, "episode_id")
        .groupBy("director_id")
        .agg(
            F.count("*").alias("episodes"),
            F.count("rating").alias("rated_episodes"),
            F.count_distinct("series_id").alias("series_count"),
            F.avg("rating").alias("avg_rating"),
            F.max("rating").alias("best_rating"),
        )
    )
    joined = stats.join(
        min_label_per_key(_select_names(names), "director_id"), "director_id", "left"
    )
    return joined.select("director_id", "name", *stats.columns[1:])


def series_cast(
    episode: DataFrame, credits: DataFrame, names: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each series' top performers by episode count, with their share of its episodes."""
    episodes = series_episodes(episode)
    appearances = (
        credits.filter(
            F.col("category").isin(*PERFORMER_CATEGORIES) & is_known(F.col("nconst"))
        )
        .selectExpr("tconst AS episode_id", "nconst AS person_id")
        .distinct()
    )
    counts = (
        skew_join(episodes, appearances, "episode_id")
        .groupBy("series_id", "person_id")
        .agg(F.count("*").alias("episodes"))
    )
    top_cast = top_per_group(
        counts, ["series_id"], ["episodes DESC", "person_id"], limit
    )
    series_totals = episodes.groupBy("series_id").agg(F.count("*").alias("length"))
    return with_label(
        top_cast.join(series_totals, "series_id"), "person_id", _select_names(names)
    ).selectExpr(
        "series_id",
        "place",
        "person_id",
        "name",
        "episodes",
        "episodes / length AS episode_share",
    )


def recurring_partnerships(
    crew: DataFrame, ratings: DataFrame, min_titles: int = 2
) -> DataFrame:
    """Return director-writer pairs sharing at least ``min_titles`` titles, with the mean rating."""
    title_crews = (
        crew.filter("tconst IS NOT NULL")
        .select("tconst", "directors", "writers")
        .distinct()
    )
    crews_with_ratings = skew_join(
        title_crews, highest_ratings(ratings, "tconst"), "tconst", "left"
    )
    return (
        _collaborations(crews_with_ratings)
        .distinct()
        .groupBy("director_id", "writer_id")
        .agg(
            F.count("*").alias("titles"),
            F.count("rating").alias("rated_titles"),
            F.avg("rating").alias("avg_rating"),
        )
        .filter(F.col("titles") >= min_titles)
    )


def crew_influence(crew: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each person's collaborator count and PageRank in the director-writer graph."""
    edges = _collaborations(crew.select("directors", "writers").distinct()).toDF(
        "src", "dst"
    )
    return page_rank(edges, iterations).toDF("person_id", "partners", "influence")


def degrees_of_separation(credits: DataFrame, person_id: str) -> DataFrame:
    """Return each credited person's title count and shortest-path distance from ``person_id``.

    People who share a title are one hop apart. The distance is null if there is no path.
    """
    valid_credits = credits.filter(
        is_known(F.col("tconst")) & is_known(F.col("nconst"))
    )
    edges = materialize(
        valid_credits.select("nconst", "tconst").toDF("member", "group").distinct()
    )
    title_counts = edges.groupBy("member").count()
    distances = bipartite_distances(edges, person_id)
    return title_counts.join(distances, "member", "left").toDF(
        "person_id", "titles", "distance"
    )


def _collaborations(crew: DataFrame) -> DataFrame:
    """Explode each crew row into director-writer pairs, excluding self-pairs."""
    parsed_crew = crew.withColumn("writers", id_list(F.col("writers")))
    return (
        parsed_crew.withColumn("director_id", F.explode(id_list(F.col("directors"))))
        .withColumn("writer_id", F.explode("writers"))
        .filter("director_id != writer_id")
        .drop("directors", "writers")
    )


def _select_names(names: DataFrame) -> DataFrame:
    return names.selectExpr("nconst", "primary_name AS name")
