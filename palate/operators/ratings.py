"""Ratings learned from words: a ridge regression on the distinct words of rated reviews."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class RatingModel:
    """A base rating and a weight for each word; the vocabulary and its weights fit in one machine's memory."""

    vocabulary: CountVectorizerModel
    fit: LinearRegressionModel

    def predict(self, reviews: DataFrame, words: str = "words", out: str = "rating") -> DataFrame:
        """``reviews`` with the rating that their words go with, between 1 and 5; unknown words add nothing."""
        found = self.fit.setPredictionCol("_rating").transform(self.vocabulary.transform(reviews))
        return found.withColumn(out, F.greatest(F.lit(1.0), F.least(F.lit(5.0), "_rating"))).drop("_rating", "_features")

    def weights(self, reviews: DataFrame) -> DataFrame:
        """Columns word, weight; the base has the word null."""
        rows = [(None, self.fit.intercept), *zip(self.vocabulary.vocabulary, self.fit.coefficients.toArray().tolist())]
        return reviews.sparkSession.createDataFrame(rows, "word string, weight double")


def learn_ratings(rated: DataFrame, penalty: float = 10.0, words: str = "words", stars: str = "stars") -> RatingModel | None:
    """Least squares plus ``penalty`` times the sum of squared word weights; the base is free.

    ``words`` is an array of which repeats don't count.  None if no review holds a word.
    """
    size = rated.select(F.explode(words).alias("word")).distinct().count()
    if not size:
        return None
    vocabulary = CountVectorizer(inputCol=words, outputCol="_features", vocabSize=size, binary=True).fit(rated)
    n, spread = rated.agg(F.count(stars), F.stddev(stars)).first()
    # Spark minimises the mean of half the squares and divides its penalty by the spread of the ratings.
    regression = LinearRegression(featuresCol="_features", labelCol=stars, regParam=penalty * (spread or 0.0) / n,
                                  standardization=False, solver="l-bfgs", maxIter=500, tol=1e-9)
    return RatingModel(vocabulary, regression.fit(vocabulary.transform(rated)))


def held_out_error(rated: DataFrame, held_out, stars: str = "stars", **options) -> DataFrame:
    """Columns n, model_error, mean_error: mean absolute errors on the reviews where ``held_out``, fitted on the others."""
    others = rated.where(~held_out)
    model, mean = learn_ratings(others, stars=stars, **options), others.agg(F.avg(stars)).first()[0]
    asked = rated.where(held_out)
    asked = model.predict(asked) if model else asked.withColumn("rating", F.lit(mean))
    return asked.agg(F.count(stars).alias("n"), F.avg(F.abs(F.col("rating") - F.col(stars))).alias("model_error"),
                     F.avg(F.abs(F.lit(mean) - F.col(stars))).alias("mean_error"))
