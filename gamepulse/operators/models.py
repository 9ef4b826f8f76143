"""Predicting a user review's score from its text with Spark ML.

The review text is tokenised, hashed into a fixed-width term-frequency vector
(no vocabulary to collect), weighted by IDF and fed to a linear regression.
Training is distributed over the scored reviews; prediction is a narrow
projection, so unscored reviews of any volume are scored in one pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 16
MIN_SCORE, MAX_SCORE = 0, 10


def score_pipeline(text_col: str = "review", label_col: str = "score") -> Pipeline:
    """Tokenise, hash, weight by IDF and regress the score on the review text."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=HASH_FEATURES),
            IDF(inputCol="_tf", outputCol="_features"),
            LinearRegression(featuresCol="_features", labelCol=label_col, predictionCol="_prediction", regParam=0.3, elasticNetParam=0.0, maxIter=50),
        ]
    )


def fit_score_model(reviews: DataFrame) -> PipelineModel:
    """Fit on reviews that have both a score and text."""
    train = reviews.filter(F.col("score").isNotNull()).select(
        F.coalesce(F.col("review"), F.lit("")).alias("review"), F.col("score").cast("double").alias("score")
    )
    return score_pipeline().fit(train)


def predict_scores(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``predicted_score``, clipped to the 0..10 score range."""
    prepared = reviews.withColumn("_text", F.coalesce(F.col("review"), F.lit("")))
    scored = model.transform(prepared.withColumnRenamed("review", "_original_review").withColumnRenamed("_text", "review"))
    clipped = F.greatest(F.lit(float(MIN_SCORE)), F.least(F.lit(float(MAX_SCORE)), F.col("_prediction")))
    return (
        scored.withColumn("predicted_score", clipped)
        .drop("review", "_words", "_tf", "_features", "_prediction")
        .withColumnRenamed("_original_review", "review")
    )


def review_score_model(user_reviews: DataFrame) -> DataFrame:
    """Train on scored reviews; return every review with its given and predicted score (NULL if no review has a score)."""
    if user_reviews.filter(F.col("score").isNotNull()).isEmpty():
        return user_reviews.select("url", "position", "platform", "score", F.lit(None).cast("double").alias("predicted_score"))
    model = fit_score_model(user_reviews)
    return predict_scores(model, user_reviews).select("url", "position", "platform", "score", "predicted_score")
