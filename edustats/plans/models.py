"""Learned models on the platform's data, built with Spark ML.

Features are computed with DataFrame aggregates; models are Spark ML
estimators, so training is distributed and the fitted model scores every
row in the same job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edustats.functions.text import log_level
from edustats.operators.indexing import dense_index
from edustats.operators.joins import broadcast_if_bounded, remove_listed
from edustats.plans.engagement import learner_course_points
from edustats.plans.keywords import subtitle_words
from edustats.plans.logs import LOG_LEVELS
from edustats.plans.views import view_sessions
from edustats.session import stored


def _split_flag(col: str, test_share: float = 0.2, seed: int = 7):
    """A deterministic held-out flag from a hash of a key column."""
    return (F.abs(F.xxhash64(F.col(col), F.lit(seed))) % 1000) < int(test_share * 1000)


# --- learner segments -------------------------------------------------------

def learner_features(views: DataFrame, chapters: DataFrame, learners: DataFrame) -> DataFrame:
    """Engagement features of every registered learner (zeros for non-viewers)."""
    activity = (views.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("views"),
                     F.count_distinct(F.to_date("viewed_at")).alias("active_days")))
    courses = learner_course_points(views, chapters).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("courses_started"), F.avg("ratio").alias("mean_ratio"),
        F.count(F.when(F.col("ratio") > 0.9, 1)).alias("courses_completed"))
    sessions = view_sessions(views).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("views").alias("views_per_session"))
    feats = (learners.select("user_id").join(activity, "user_id", "left")
             .join(courses, "user_id", "left").join(sessions, "user_id", "left"))
    return feats.na.fill(0, ["views", "active_days", "courses_started", "courses_completed", "sessions"]) \
        .na.fill(0.0, ["mean_ratio", "views_per_session"])


SEGMENT_FEATURES = ("views", "active_days", "courses_started", "courses_completed", "mean_ratio",
                    "sessions", "views_per_session")


def learner_segments(views: DataFrame, chapters: DataFrame, learners: DataFrame,
                     k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster learners into ``k`` engagement segments (k-means on scaled log features).

    Segments are numbered 0..k-1 by increasing mean views, so the numbering
    is stable across runs.
    """
    feats = learner_features(views, chapters, learners)
    # The features feed the scaler fit, the k-means fit and the scoring;
    # keeping them avoids recomputing the view aggregates for each pass.
    logged = feats.select("user_id", *SEGMENT_FEATURES,
                          *[F.log1p(F.col(c).cast("double")).alias(f"l_{c}") for c in SEGMENT_FEATURES]).persist()
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"l_{c}" for c in SEGMENT_FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    scored = pipe.fit(logged).transform(logged).persist()
    order = (scored.groupBy("cluster").agg(F.avg("views").alias("mv"))
             .withColumn("segment", F.row_number().over(Window.orderBy("mv", "cluster")) - 1))
    return (scored.join(broadcast_if_bounded(order.select("cluster", "segment")), "cluster")
            .select("user_id", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES))


# --- course topic clusters --------------------------------------------------

def course_topic_clusters(lines: DataFrame, boring: DataFrame, k: int = 8, num_features: int = 1 << 12,
                          seed: int = 5) -> DataFrame:
    """Cluster courses by their subtitle words (TF-IDF vectors, cosine k-means).

    Words are hashed to ``num_features`` slots and counted per (course, slot)
    before a course's vector is built, so its size does not grow with its
    vocabulary. The vectors are stored, as the weights, the clusters and the
    result each read them. Every course with subtitles gets a row; one without
    words that tell it from the others has a NULL cluster.
    """
    courses = lines.select("course_id").distinct()
    words = remove_listed(subtitle_words(lines).select("course_id", "word"), boring)
    counts = words.groupBy("course_id", "word").agg(F.count(F.lit(1)).alias("n"))
    slots = counts.groupBy("course_id", F.pmod(F.hash("word"), F.lit(num_features)).alias("slot")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
    by_slot = F.sort_array(F.collect_list(F.struct("slot", F.col("n").cast("double").alias("n"))))
    per_course = slots.groupBy("course_id").agg(
        F.sum("n").alias("words"), F.sum("words").alias("distinct_words"), by_slot.alias("by_slot"))

    @F.udf(VectorUDT())
    def vector(slots, counts):
        return Vectors.sparse(num_features, slots, counts)

    counted = stored(lines.sparkSession, per_course.select(
        "course_id", "words", "distinct_words", vector("by_slot.slot", "by_slot.n").alias("tf")), "course-words")
    none = F.lit(None).cast("int").alias("cluster")
    if counted.isEmpty():
        return courses.select("course_id", none, F.lit(0).cast("bigint").alias("words"),
                              F.lit(0).cast("bigint").alias("distinct_words"))
    weighted = IDF(inputCol="tf", outputCol="tfidf").fit(counted).transform(counted)
    telling = Normalizer(inputCol="tfidf", outputCol="features").transform(
        weighted.where(F.exists(vector_to_array("tfidf"), lambda x: x != 0)))
    clusters = telling.select("course_id", none)
    if telling.limit(k).count() == k:
        clusters = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", distanceMeasure="cosine") \
            .fit(telling).transform(telling).select("course_id", F.col("cluster").cast("int").alias("cluster"))
    return (courses.join(counted.select("course_id", "words", "distinct_words"), "course_id", "left")
            .join(clusters, "course_id", "left")
            .select("course_id", "cluster", F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


# --- course recommendations -------------------------------------------------

#: Learners are scored together as long as their scores for all courses are at most so many.
SCORES_AT_ONCE = 4_000_000


def course_recommendations(views: DataFrame, chapters: DataFrame, titles: DataFrame, k: int = 5,
                           rank: int = 10, reg: float = 0.05, alpha: float = 10.0, seed: int = 3) -> DataFrame:
    """For each learner, the ``k`` unstarted courses with the highest implicit-ALS score.

    Confidence is the number of a course's chapters the learner has seen.
    Course factors form a small matrix (one row per course), sent to every
    executor; each learner's scores for every course are computed exactly
    with numpy in Arrow batches, started courses are masked, and the best
    ``k`` kept. No learner-course cross product is materialised in Spark.
    """
    seen = learner_course_points(views, chapters).select("user_id", "course_id", "seen")
    als = ALS(userCol="uid", itemCol="iid", ratingCol="seen", implicitPrefs=True, rank=rank,
              regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop", nonnegative=True)
    # ALS wants 32-bit ids: index users and courses densely.
    users = dense_index(seen, "user_id", "uid")
    courses = broadcast_if_bounded(dense_index(seen, "course_id", "iid"))
    train = seen.join(users, "user_id").join(courses, "course_id")
    model = als.fit(train)
    item_pdf = model.itemFactors.join(courses.withColumnRenamed("iid", "id"), "id").select("course_id", "features").toPandas()
    item_ids = item_pdf["course_id"].to_numpy(dtype="int64")
    item_mat = np.vstack(item_pdf["features"].map(np.asarray).to_list()) if len(item_pdf) else np.zeros((0, rank))
    spark = seen.sparkSession
    shared = spark.sparkContext.broadcast((item_ids, item_mat))
    started = seen.groupBy("user_id").agg(F.collect_set("course_id").alias("started"))
    user_vecs = (model.userFactors.join(users.withColumnRenamed("uid", "id"), "id")
                 .select("user_id", "features").join(started, "user_id"))

    def recommend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, mat = shared.value
        place = pd.Series(np.arange(len(ids)), index=ids)
        for batch in batches:
            if batch.empty or len(ids) == 0:
                continue
            step = max(SCORES_AT_ONCE // len(ids), 1)
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                scores = np.vstack(part["features"].map(np.asarray).to_list()) @ mat.T
                taken = np.repeat(np.arange(len(part)), part["started"].map(len))
                scores[taken, place.loc[np.concatenate(part["started"].to_list())]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                score = np.take_along_axis(scores, best, axis=1)
                row, rank_ = np.nonzero(np.isfinite(score))
                yield pd.DataFrame({"user_id": part["user_id"].to_numpy()[row], "rank": (rank_ + 1).astype("int32"),
                                    "course_id": ids[best[row, rank_]], "score": score[row, rank_].astype("float64")})

    recs = user_vecs.mapInPandas(recommend, "user_id BIGINT, rank INT, course_id BIGINT, score DOUBLE")
    first_title = titles.groupBy("course_id").agg(F.min("title").alias("title"))
    return recs.join(broadcast_if_bounded(first_title), "course_id", "left") \
        .select("user_id", "rank", "course_id", "title", "score")


# --- completion prediction --------------------------------------------------

def first_week_features(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per (learner, course): activity in the first 7 days after the first view, and the outcome."""
    copies = broadcast_if_bounded(
        chapters.where(F.col("course_id").isNotNull() & F.col("chapter_id").isNotNull())
        .groupBy("chapter_id", "course_id").agg(F.count(F.lit(1)).alias("copies")))
    sizes = broadcast_if_bounded(chapters.where(F.col("course_id").isNotNull())
                                 .groupBy("course_id").agg(F.count(F.lit(1)).alias("total")))
    rows = (views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()
                        & F.col("viewed_at").isNotNull())
            .select("user_id", "chapter_id", "viewed_at").join(copies, "chapter_id"))
    starts = rows.groupBy("user_id", "course_id").agg(F.min("viewed_at").alias("start"))
    week = rows.join(starts, ["user_id", "course_id"]).where(
        F.col("viewed_at") < F.col("start") + F.expr("INTERVAL 7 DAYS"))
    # A course's chapters and a week's days are few, so their sets are kept with the group: the rows are not dealt out again.
    wk = week.groupBy("user_id", "course_id").agg(
        F.count(F.lit(1)).alias("week_views"),
        F.size(F.collect_set("chapter_id")).cast("bigint").alias("week_chapters"),
        F.size(F.collect_set(F.to_date("viewed_at"))).cast("bigint").alias("week_days"))
    outcome = learner_course_points(views, chapters).select("user_id", "course_id", "ratio")
    return (wk.join(sizes, "course_id").join(outcome, ["user_id", "course_id"])
            .withColumn("week_ratio", (F.col("week_chapters") / F.col("total")).cast("double"))
            .withColumn("label", (F.col("ratio") > 0.9).cast("double")))


def course_completion_predictor(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Predict completion (ratio > 0.9) of every started course from the learner's first week in it.

    Learners are split by a hash of their id, so no learner is in both the
    training and the held-out part; ``held_out`` tells the learners that the
    model has not seen. The features are stored, as the scaler, the model and
    the prediction each read them.
    """
    feats = stored(views.sparkSession, first_week_features(views, chapters), "first-weeks").withColumn("held_out", _split_flag("user_id"))
    cols = ["week_views", "week_chapters", "week_days", "week_ratio", "total"]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(
        feats.select("user_id", "course_id", "label", "held_out",
                     *[F.col(c).cast("double").alias(c) for c in cols]))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    train = assembled.where(~F.col("held_out"))
    pipe = Pipeline(stages=[scaler, LogisticRegression(featuresCol="features", labelCol="label",
                                                       maxIter=50, regParam=0.01)])
    model = pipe.fit(train)
    scored = model.transform(assembled)
    return scored.select("user_id", "course_id", "week_ratio", F.col("label").cast("int").alias("completed"),
                         F.col("prediction").cast("int").alias("predicted"),
                         F.get(vector_to_array("probability"), F.lit(1)).alias("probability"), "held_out")


# --- log level classifier ---------------------------------------------------

def _level_documents(lines: DataFrame) -> DataFrame:
    """(line, raw_level, level, tokens): ``level`` is the clean level when the first field,
    trimmed and upper-cased, is a known level, else NULL; tokens are the lower-cased words
    of the message: the text after a known level, else the whole line."""
    raw = log_level("line")
    clean = F.upper(F.trim(raw))
    text = F.when(clean.isin(*LOG_LEVELS), F.regexp_replace("line", r"^:*[^:]+:+", "")).otherwise(F.col("line"))
    tokens = F.filter(F.split(F.lower(F.regexp_replace(text, r"[^A-Za-z ]", " ")), " "), lambda t: F.length(t) > 1)
    return lines.select("line", raw.alias("raw_level"), F.when(clean.isin(*LOG_LEVELS), clean).alias("level"),
                        tokens.alias("tokens"))


def _level_label():
    index = {lvl: float(i) for i, lvl in enumerate(LOG_LEVELS)}
    return F.create_map(*[x for lvl, i in index.items() for x in (F.lit(lvl), F.lit(i))])[F.col("level")]


def _level_pipeline(num_features: int) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=50, regParam=0.001),
    ])


def log_level_classifier(lines: DataFrame, num_features: int = 1 << 14) -> DataFrame:
    """Assign a level to lines whose level field is missing or malformed.

    Lines whose first field, trimmed, is a known level (in any case) train
    a multinomial logistic regression on hashed words of the text after
    the level; the model then labels the other lines. Output: every
    unlabelled line with its predicted level, NULL for a line without words.
    """
    docs = _level_documents(lines)
    model = _level_pipeline(num_features).fit(docs.where(F.col("level").isNotNull()).withColumn("label", _level_label()))
    names = F.array(*[F.lit(lvl) for lvl in LOG_LEVELS])
    return model.transform(docs.where(F.col("level").isNull())).select(
        "line", "raw_level", F.when(F.size("tokens") > 0, F.element_at(names, F.col("prediction").cast("int") + 1))
        .alias("predicted_level"))


def log_level_classifier_accuracy(lines: DataFrame, num_features: int = 1 << 14) -> tuple[float, float]:
    """Held-out accuracy of the level classifier on lines whose level is known,
    with the accuracy of always answering the most common training level."""
    docs = (_level_documents(lines).where(F.col("level").isNotNull())
            .withColumn("label", _level_label()).withColumn("held_out", _split_flag("line")))
    train = docs.where(~F.col("held_out"))
    model = _level_pipeline(num_features).fit(train)
    scored = model.transform(docs.where(F.col("held_out")))
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()["a"]
    common = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    base = scored.agg(F.avg((F.col("label") == F.lit(common)).cast("double")).alias("b")).first()["b"]
    return float(accuracy or 0.0), float(base or 0.0)
