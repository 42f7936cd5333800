"""Jobs over the song catalog and learned models of listening.

The neighbour and recommendation searches compare blocks of songs in tasks of
their own (see ``melodex.operators.neighbors``). Models use Spark ML, whose
training is distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.operators.neighbors import best_by_dot_product, nearest_by_distance
from melodex.operators.numbering import dense_ids
from melodex.sources.tables import read_table

CATALOG_TABLE = "song_catalog"
HISTORY_TABLE = "listening_history"

# Audio features compared by the neighbour search.
SIMILARITY_FEATURES = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness",
                       "liveness", "valence"]

# Audio features the clustering groups songs by.
CLUSTER_FEATURES = ["danceability", "energy", "loudness", "speechiness", "acousticness",
                    "instrumentalness", "liveness", "valence", "tempo"]

# Features that predict danceability.
DANCEABILITY_INPUTS = ["energy", "key", "loudness", "mode", "speechiness", "acousticness",
                       "instrumentalness", "liveness", "valence", "tempo", "duration_ms"]


def similar_songs(catalog: DataFrame, k: int = 5) -> DataFrame:
    """For each song with all seven features, the ``k`` nearest other songs, ties by smaller id."""
    complete = catalog.select("song_id", *SIMILARITY_FEATURES).dropna(subset=SIMILARITY_FEATURES)
    found = nearest_by_distance(complete, "song_id", SIMILARITY_FEATURES, k)
    return found.select(F.col("query_id").alias("song_id"), "rank", F.col("item_id").alias("neighbor_id"),
                        F.col("score").alias("distance"))


def _imputed_features(cols: list[str], out: str, scale: bool):
    filled = [f"_f_{c}" for c in cols]
    stages = [Imputer(inputCols=cols, outputCols=filled, strategy="mean"),
              VectorAssembler(inputCols=filled, outputCol=out if not scale else "_raw")]
    if scale:
        stages.append(StandardScaler(inputCol="_raw", outputCol=out, withMean=True, withStd=True))
    return stages


def song_feature_clusters(catalog: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """k-means clusters of catalog songs over standardised audio features.

    Missing feature values are filled with the feature's mean, so every song
    gets a cluster. Returns (song_id, name, cluster).
    """
    data = catalog.select("song_id", "name", *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES])
    stages = _imputed_features(CLUSTER_FEATURES, "features", scale=True)
    stages.append(KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"))
    model = Pipeline(stages=stages).fit(data)
    return model.transform(data).select("song_id", "name", F.col("cluster").cast("int").alias("cluster"))


def fit_danceability_model(catalog: DataFrame, train_fraction: float = 0.8, seed: int = 11):
    """Fit a linear model of danceability on the other audio features.

    Returns (model, training rows, held-out rows); songs without a known
    danceability are never used for fitting.
    """
    data = catalog.select("song_id", F.col("danceability").cast("double").alias("danceability"),
                          *[F.col(c).cast("double").alias(c) for c in DANCEABILITY_INPUTS])
    known = data.where(F.col("danceability").isNotNull())
    train, held_out = known.randomSplit([train_fraction, 1 - train_fraction], seed)
    stages = _imputed_features(DANCEABILITY_INPUTS, "features", scale=True)
    stages.append(LinearRegression(featuresCol="features", labelCol="danceability",
                                   predictionCol="predicted_danceability", regParam=0.01))
    model = Pipeline(stages=stages).fit(train)
    return model, train, held_out


def danceability_model(catalog: DataFrame) -> DataFrame:
    """Score every catalog song with the fitted model: (song_id, danceability, predicted_danceability)."""
    model, _, _ = fit_danceability_model(catalog)
    data = catalog.select("song_id", F.col("danceability").cast("double").alias("danceability"),
                          *[F.col(c).cast("double").alias(c) for c in DANCEABILITY_INPUTS])
    return model.transform(data).select("song_id", "danceability", "predicted_danceability")


def user_song_recommendations(history: DataFrame, catalog: DataFrame, k: int = 10, rank: int = 10,
                              max_iter: int = 10, reg: float = 0.1, seed: int = 3) -> DataFrame:
    """For every listener, ``k`` catalog titles they never played, by implicit-feedback ALS.

    Plays per (listener, title) are the implicit ratings. A listener's
    scores are computed against every recommendable title and their own
    titles masked out, so exactly the best ``k`` unplayed titles are
    returned (fewer only when fewer remain). Returns (name, rank, song, score).
    """
    titles = catalog.where(F.col("name").isNotNull()).select(F.col("name").alias("song")).distinct()
    plays = (history.where(F.col("song").isNotNull() & F.col("name").isNotNull())
             .join(titles, "song", "left_semi")
             .groupBy("name", "song").agg(F.count(F.lit(1)).cast("float").alias("plays")))
    users = dense_ids(plays, "name", "user_idx")
    items = dense_ids(plays, "song", "item_idx")
    ratings = (plays.join(users, "name").join(items, "song")
               .select(F.col("user_idx").cast("int").alias("user_idx"),
                       F.col("item_idx").cast("int").alias("item_idx"), "plays"))
    als = ALS(userCol="user_idx", itemCol="item_idx", ratingCol="plays", implicitPrefs=True, rank=rank,
              maxIter=max_iter, regParam=reg, seed=seed, coldStartStrategy="drop", nonnegative=False)
    model = als.fit(ratings)
    played = ratings.groupBy("user_idx").agg(F.collect_list(F.col("item_idx").cast("long")).alias("played"))
    queries = model.userFactors.join(played, model.userFactors.id == played.user_idx)
    best = best_by_dot_product(queries, "id", "features", model.itemFactors, "id", "features", k,
                               excluded="played")
    return (best.join(users, best.query_id == users.user_idx)
            .join(items, best.item_id == items.item_idx)
            .select("name", "rank", "song", "score"))


# -- runs over a folder of tables --------------------------------------------

def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_TABLE)


def run_similar_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_songs(_catalog(spark, tables_dir))


def run_song_feature_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_feature_clusters(_catalog(spark, tables_dir))


def run_danceability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return danceability_model(_catalog(spark, tables_dir))


def run_user_song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = read_table(spark, tables_dir, HISTORY_TABLE).select("name", "song")
    return user_song_recommendations(history, _catalog(spark, tables_dir).select("name"))




# -- reference SQL (DuckDB) over the tables registered as views ----------------

SIMILAR_SONGS_SQL = """
WITH s AS (SELECT song_id, danceability, energy, speechiness, acousticness, instrumentalness, liveness, valence
           FROM song_catalog
           WHERE danceability IS NOT NULL AND energy IS NOT NULL AND speechiness IS NOT NULL
             AND acousticness IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL
             AND valence IS NOT NULL),
d AS (SELECT a.song_id, b.song_id AS neighbor_id,
             sqrt((a.danceability - b.danceability) ** 2 + (a.energy - b.energy) ** 2
                  + (a.speechiness - b.speechiness) ** 2 + (a.acousticness - b.acousticness) ** 2
                  + (a.instrumentalness - b.instrumentalness) ** 2 + (a.liveness - b.liveness) ** 2
                  + (a.valence - b.valence) ** 2) AS distance
      FROM s a JOIN s b ON a.song_id <> b.song_id)
SELECT song_id, rank, neighbor_id, distance FROM (
  SELECT song_id, CAST(row_number() OVER (PARTITION BY song_id ORDER BY distance, neighbor_id) AS INTEGER) AS rank,
         neighbor_id, distance FROM d)
WHERE rank <= 5
"""
