"""Models that fill gaps in the listing feed, trained with Spark MLlib.

Training and scoring run as distributed Spark jobs (feature hashing,
aggregated sufficient statistics); no rows pass through the driver. Each
event counts once, by its newest record, so one event listed on many
snapshots does not dominate training. Events are split into training and
held-out sets by a hash of the id, which is stable across reruns and task
retries.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of events (by id hash) held out from training for evaluation.
HELD_OUT_BUCKETS = 5


def held_out(id_col: str = "id") -> Column:
    """True for the events kept out of training (one in HELD_OUT_BUCKETS)."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(HELD_OUT_BUCKETS)) == 0


def _segment_text(df: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("venue_name", F.lit("")))
    return df.withColumn("_text", text)


def train_segment_classifier(events: DataFrame) -> PipelineModel:
    """Naive Bayes over hashed word counts of name and venue name, predicting
    the segment (``event_type``) of events that have one."""
    labelled = _segment_text(events.where(F.col("event_type").isNotNull()))
    label = StringIndexer(inputCol="event_type", outputCol="_label", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        label,
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=1 << 18),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                   probabilityCol="_prob", rawPredictionCol="_raw", smoothing=1.0),
    ])
    model = pipeline.fit(labelled)
    labels = model.stages[0].labels
    return PipelineModel(stages=[*model.stages[1:], IndexToString(
        inputCol="_pred", outputCol="predicted_event_type", labels=labels)])


def predict_segments(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Events with ``predicted_event_type`` and its probability."""
    scored = model.transform(_segment_text(events))
    return scored.withColumn(
        "confidence", F.array_max(vector_to_array(F.col("_prob")))
    ).drop("_text", "_words", "_features", "_raw", "_prob", "_pred")


PRICE_CATEGORIES = ("event_type", "genre", "venue", "weekday")


def _price_features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.concat_ws(" @ ", F.coalesce("venue_name", F.lit("?")), F.coalesce("city", F.lit("?"))).alias("venue"),
        F.coalesce(F.dayofweek("start_date"), F.lit(0)).cast("string").alias("weekday"),
    ).fillna("?", subset=["event_type", "genre"])


def train_price_estimator(events: DataFrame) -> PipelineModel:
    """Linear regression of log minimum price on segment, genre, venue and
    weekday, trained on events with a positive minimum price.

    The regression learns how far a price lies from the median of all. It is
    regularised so that a venue with few events stays close to that median. Venues
    are hashed, so their number is not limited by the driver's memory.
    """
    priced = _price_features(events.where(F.col("min_ticket_price") > 0)).withColumn(
        "_log_price", F.log1p("min_ticket_price")
    )
    middle = priced.agg(F.percentile_approx("_log_price", 0.5)).first()[0]
    model = Pipeline(stages=[
        FeatureHasher(inputCols=list(PRICE_CATEGORIES), outputCol="_features", numFeatures=1 << 16),
        LinearRegression(featuresCol="_features", labelCol="_from_middle", predictionCol="_off",
                         regParam=1.0, fitIntercept=False, standardization=False),
    ]).fit(priced.withColumn("_from_middle", F.col("_log_price") - F.lit(middle)))
    estimate = SQLTransformer(statement=f"SELECT *, _off + {middle!r}D AS _log_estimate FROM __THIS__")
    return PipelineModel(stages=[*model.stages, estimate])


def known_event_prices(listings: DataFrame) -> DataFrame:
    """The latest listed minimum price of every event that has one: one row
    per id, from a partial ``max_by`` aggregate, so an event listed on every
    snapshot never gathers its records in one task."""
    priced = listings.where(F.col("min_ticket_price").isNotNull())
    return priced.groupBy("id").agg(
        F.max_by("min_ticket_price", F.struct("fetched_at", "landed_at")).alias("_known_price")
    )


def estimate_prices(model: PipelineModel, events: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Events with ``estimated_min_price`` and the ``basis`` of the estimate.

    An event listed with prices on another snapshot takes its latest listed
    minimum price ('same_event'); the others take the model's estimate
    ('model'). ``known`` is :func:`known_event_prices` of the listing history
    (one row per id, so the join never pairs records of an event).
    """
    scored = model.transform(_price_features(events)).select(
        *events.columns, F.expm1("_log_estimate").alias("_model_price")
    )
    if known is None:
        return scored.select(
            *events.columns,
            F.col("_model_price").alias("estimated_min_price"),
            F.lit("model").alias("basis"),
        )
    joined = scored.join(known, "id", "left")
    return joined.select(
        *events.columns,
        F.coalesce("_known_price", "_model_price").alias("estimated_min_price"),
        F.when(F.col("_known_price").isNotNull(), F.lit("same_event")).otherwise(F.lit("model")).alias("basis"),
    )
