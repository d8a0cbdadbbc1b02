"""palate: review-text analytics and content-based restaurant recommendation on Spark.

The library turns a raw review feed plus business and user listings into
user and restaurant text profiles, cleans the text (tokenise, normalise,
spell-correct, stem), weights terms by TF-IDF and matches users to
restaurants by cosine similarity.  Every operator is a function from
DataFrames to DataFrames, so jobs compose into one lazy Spark plan.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
