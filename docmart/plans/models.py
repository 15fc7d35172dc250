"""Models trained with Spark ML on the warehouse rows: segments, resolution time, issue type, churn.

Features are built with built-in column functions and the estimators are Spark ML's
distributed ones, so training and scoring partition like any other job.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions import columns as C
from docmart.plans.loads import loaded_table, winners_of
from docmart.session import prepare

SEED = 7


def held_out(ts_col: str):
    """Rows created on a day of month divisible by 5 are held out for evaluation."""
    return (F.dayofmonth(ts_col) % 5) == 0


# ---------------------------------------------------------------- segments
def user_features(users: DataFrame, sessions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per registered user: activity volume, session shape, device mix and support contact."""
    s = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(C.day_of("start_time")).alias("active_days"),
        F.avg("session_duration_sec").alias("avg_duration"),
        F.avg("pages_visited_count").alias("avg_pages"),
        F.avg("actions_count").alias("avg_actions"),
        F.avg((F.col("device_type") == "mobile").cast("double")).alias("mobile_share"),
        F.avg((F.col("device_type") == "desktop").cast("double")).alias("desktop_share"),
        F.avg((F.col("device_type") == "tablet").cast("double")).alias("tablet_share"))
    t = tickets.groupBy("user_id").agg(F.count(F.lit(1)).alias("tickets"))
    f = users.select("user_id").join(s, "user_id", "left").join(t, "user_id", "left")
    return f.na.fill(0, [c for c in f.columns if c != "user_id"])


FEATURES = ["sessions", "active_days", "avg_duration", "avg_pages", "avg_actions", "mobile_share",
            "desktop_share", "tablet_share", "tickets"]


def user_behaviour_clusters(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Segment registered users with k-means on standardised behaviour features."""
    prepare(spark)
    f = user_features(loaded_table(spark, source_dir, "users"), loaded_table(spark, source_dir, "user_sessions"),
                      loaded_table(spark, source_dir, "support_tickets"))
    f = f.select("user_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(f)
    return model.transform(f).select("user_id", F.col("segment").cast("int"), *FEATURES)


# ---------------------------------------------------------------- resolution hours
def median_by(train: DataFrame, keys: list[str], label: str, accuracy: int = 100_000) -> DataFrame:
    """Per-group median of the label: the constant that minimises absolute error in a group."""
    return train.groupBy(*keys).agg(F.percentile_approx(label, 0.5, accuracy).alias(f"median_{'_'.join(keys)}"))


def predict_resolution_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a ticket's resolution hours; train on most days, score the held-out days.

    The model is the median of the ticket's status, the estimate that minimises the absolute error
    the predictions are judged by; a status without training tickets takes the overall median.
    Training is two partial aggregates; scoring is a join with their small result.
    """
    prepare(spark)
    t = loaded_table(spark, source_dir, "support_tickets").select(
        "ticket_id", "created_at", "status", F.col("resolution_hours").cast("double").alias("label"))
    train, test = t.where(~held_out("created_at")), t.where(held_out("created_at"))
    overall = train.agg(F.percentile_approx("label", 0.5, 100_000)).first()[0]
    scored = test.join(median_by(train, ["status"], "label"), "status", "left")
    predicted = F.coalesce("median_status", F.lit(overall)).cast("double")
    return scored.select("ticket_id", "created_at", F.col("label").alias("actual"), predicted.alias("predicted"))


# ---------------------------------------------------------------- issue type from text
def ticket_texts(winners: DataFrame) -> DataFrame:
    """One text per ticket: its non-null message texts joined by newlines."""
    texts = F.filter(F.transform(F.coalesce("messages", F.array()), lambda m: m["message"]),
                     lambda x: x.isNotNull())
    return winners.select("ticket_id", "created_at", "issue_type", F.array_join(texts, "\n").alias("text"))


def _text_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(labelCol="label", featuresCol="features", modelType="multinomial", smoothing=1.0),
    ])


def _accuracy(df: DataFrame, predicted: str) -> float:
    return df.agg(F.avg((F.col(predicted) == F.col("issue_type")).cast("double"))).first()[0] or 0.0


def predict_ticket_issue_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify a ticket's issue type from its message texts, or fall back to the prior.

    A multinomial naive Bayes model over hashed word counts (one aggregate pass) is fitted on four
    fifths of the training tickets and compared on the rest with always answering the most
    frequent training label.  The better of the two is
    refitted on all training tickets and scores the held-out days.  The text model must win by
    two standard errors of the validation accuracy, so texts that carry no signal about the
    issue do not replace the prior by chance.
    """
    prepare(spark)
    t = ticket_texts(winners_of(spark, source_dir, "support_tickets")).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = t.where(~held_out("created_at")), t.where(held_out("created_at"))
    in_fit = (F.abs(F.xxhash64("ticket_id")) % 5) != 0
    fit, val = train.where(in_fit), train.where(~in_fit)

    def majority(df: DataFrame) -> str:
        row = (df.groupBy("issue_type").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("issue_type")).first())
        return row["issue_type"]

    def fit_text(df: DataFrame):
        labels = StringIndexer(inputCol="issue_type", outputCol="label", handleInvalid="skip").fit(df)
        model = _text_pipeline().fit(labels.transform(df))
        names = F.array(*[F.lit(x) for x in labels.labelsArray[0]])

        def predict(frame: DataFrame) -> DataFrame:
            return model.transform(frame).withColumn(
                "predicted", F.element_at(names, F.col("prediction").cast("int") + 1))
        return predict

    text_acc = _accuracy(fit_text(fit)(val), "predicted")
    prior_acc = _accuracy(val.withColumn("predicted", F.lit(majority(fit))), "predicted")
    n_val = max(val.count(), 1)
    margin = 2.0 * math.sqrt(max(prior_acc * (1.0 - prior_acc), 1e-12) / n_val)
    if text_acc > prior_acc + margin:
        scored = fit_text(train)(test)
    else:
        scored = test.withColumn("predicted", F.lit(majority(train)))
    return scored.select("ticket_id", "created_at", F.col("issue_type").alias("actual"), "predicted")


# ---------------------------------------------------------------- churn
LABEL_START = "2024-04-03"
LABEL_END = "2024-05-01"


def churn_frame(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per registered user active before the label period: features and the churn label."""
    cut = F.lit(LABEL_START).cast("timestamp")
    end = F.lit(LABEL_END).cast("timestamp")
    before = sessions.where(F.col("start_time") < cut)
    after = (sessions.where((F.col("start_time") >= cut) & (F.col("start_time") < end))
             .select("user_id").distinct().withColumn("returned", F.lit(1)))
    days_before = (F.unix_seconds(cut) - F.unix_seconds(F.max("start_time"))) / 86400.0
    feats = before.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("sessions"),
        F.count_distinct(C.day_of("start_time")).cast("double").alias("active_days"),
        days_before.alias("recency_days"),
        ((F.unix_seconds(cut) - F.unix_seconds(F.min("start_time"))) / 86400.0).alias("tenure_days"),
        F.count_if(F.col("start_time") >= F.lit("2024-03-06").cast("timestamp")).cast("double").alias("recent_sessions"),
        F.avg("session_duration_sec").cast("double").alias("avg_duration"))
    f = users.select("user_id").join(feats, "user_id").join(after, "user_id", "left")
    return f.withColumn("churned", F.when(F.col("returned").isNull(), 1).otherwise(0)).drop("returned")


def predict_user_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score registered users for the risk of not returning in the last four weeks.

    Candidates: logistic regressions on all activity features and on a small robust subset, and
    the plain ranking by fewer sessions mapped to [0, 1].  Each is judged by ROC AUC on a fifth
    of the training users; the best is refitted on all training users and scores the held-out
    ones.
    """
    prepare(spark)
    f = churn_frame(loaded_table(spark, source_dir, "users"), loaded_table(spark, source_dir, "user_sessions"))
    f = (f.withColumn("log_sessions", F.log1p("sessions")).withColumn("log_recent", F.log1p("recent_sessions"))
         .withColumn("label", F.col("churned").cast("double")))
    test_mask = F.substring("user_id", -1, 1).isin("0", "5")
    train, test = f.where(~test_mask), f.where(test_mask)
    in_fit = (F.abs(F.xxhash64("user_id")) % 5) != 0
    fit, val = train.where(in_fit), train.where(~in_fit)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score",
                                              metricName="areaUnderROC")

    def logistic(cols: list[str]):
        def train_on(df: DataFrame):
            model = Pipeline(stages=[
                VectorAssembler(inputCols=cols, outputCol="raw"),
                StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.1),
            ]).fit(df)
            return lambda frame: model.transform(frame).withColumn("score", vector_to_array("probability")[1])
        return train_on

    def fewer_sessions(df: DataFrame):
        return lambda frame: frame.withColumn("score", 1.0 / (1.0 + F.col("sessions")))

    candidates = {
        "all_features": logistic(["log_sessions", "active_days", "recency_days", "tenure_days",
                                  "log_recent", "avg_duration"]),
        "volume_and_recency": logistic(["log_sessions", "recency_days", "log_recent"]),
        "fewer_sessions": fewer_sessions,
    }
    scores = {name: evaluator.evaluate(make(fit)(val)) for name, make in candidates.items()}
    best = max(scores, key=lambda k: (scores[k], k == "fewer_sessions"))
    scored = candidates[best](train)(test)
    return scored.select("user_id", F.col("churned").cast("int"), F.col("score").cast("double"))
