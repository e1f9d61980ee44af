"""Ratings from review text: three sentiment probabilities mapped to 0-10.

``rating = round((p_positive - p_negative + 1) * 5, 2)``; blank text gives
NULL.  ``fit`` learns from rated reviews how their texts express a rating.
Without any, the default scorer is a small lexicon (word counts as logits)
written in native functions; a pretrained sentiment model can be supplied
instead and runs in Arrow batches on the executors, only over the rows that need it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occasio.functions.text import ngrams, tokens

# Lexicon stand-in for a sentiment model: words that signal a positive or a
# negative review of a rented or bought garment.
POSITIVE_WORDS = (
    "amazing beautiful chic classy comfortable compliments cute elegant fabulous flattering gorgeous graceful "
    "great lovely love loved perfect perfectly pretty sleek soft stunning timeless vibrant wonderful worth "
    "recommend easy fun happy best excellent nice"
).split()
NEGATIVE_WORDS = (
    "awful bad cheap disappointed disappointing faded heavy itchy poor returned ripped scratchy "
    "small stained tight torn ugly uncomfortable unflattering worst wrong loose broken damaged boring short"
).split()
NEUTRAL_LOGIT = 1.0
WORD_WEIGHT = 1.0


def lexicon_logits(text: Column) -> Column:
    """Three logits (negative, neutral, positive) from lexicon word counts."""
    toks = tokens(F.lower(text))
    pos = F.size(F.filter(toks, lambda t: t.isin(*POSITIVE_WORDS))).cast("double")
    neg = F.size(F.filter(toks, lambda t: t.isin(*NEGATIVE_WORDS))).cast("double")
    return F.array(neg * WORD_WEIGHT, F.lit(NEUTRAL_LOGIT), pos * WORD_WEIGHT)


def rating_from_logits(logits: Column) -> Column:
    """Softmax of (neg, neutral, pos) logits, then ``round((p_pos - p_neg + 1) * 5, 2)``."""
    m = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda a, x: a + x)
    p_neg = F.element_at(exps, 1) / total
    p_pos = F.element_at(exps, 3) / total
    return F.round((p_pos - p_neg + F.lit(1.0)) * F.lit(5.0), 2)


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(F.regexp_replace(text, r"\s+", " ")) == "")


def score_text(df: DataFrame, text_col: str, make_model: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None,
               batch_size: int = 64) -> DataFrame:
    """Add ``logits`` and ``sentiment_rating``; NULL for blank text.

    ``make_model`` returns a function mapping an array of texts to ``(n, 3)``
    logits; it is built once per Python worker.
    """
    blank = is_blank(F.col(text_col))
    if make_model is None:
        logits = lexicon_logits(F.col(text_col))
    else:
        model = predict_batch_udf(make_model, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size)
        logits = model(F.coalesce(F.col(text_col), F.lit("")))
    with_logits = df.withColumn("logits", F.when(~blank, logits))
    return with_logits.withColumn("sentiment_rating", F.when(F.col("logits").isNotNull(), rating_from_logits(F.col("logits"))))


def fill_ratings(df: DataFrame, text_col: str = "review_text", rating_col: str = "rating",
                 make_model: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None) -> DataFrame:
    """Predict ratings only for rows that lack one and have text; keep existing ratings.

    Adds ``predicted_rating`` (NULL where not predicted) and ``rating_filled``.
    The scorer runs only on the filtered rows; the rest pass through.
    """
    needs = F.col(rating_col).isNull() & ~is_blank(F.col(text_col))
    todo = score_text(df.where(needs), text_col, make_model).withColumnRenamed("sentiment_rating", "predicted_rating").drop("logits")
    rest = df.where(~needs).withColumn("predicted_rating", F.lit(None).cast("double"))
    both = todo.unionByName(rest)
    return both.withColumn("rating_filled", F.coalesce(F.col(rating_col), F.col("predicted_rating")))


CLASSES = ("negative", "neutral", "positive")
TERM_SLOTS = 1 << 16
# Rated texts whose terms one task keeps while the model is fitted.
TEXTS_PER_TASK = 50_000


def _with_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Add the words and two-word phrases of a text as ``terms``."""
    words = tokens(F.lower(text_col))
    return df.withColumn("terms", words).withColumn("terms", F.concat("terms", ngrams(F.col("terms"), 2)))


def _dealt(rated: DataFrame) -> DataFrame:
    """The rows in parts of about ``TEXTS_PER_TASK``, if they are more: packed files would give a task ever more of them."""
    tasks = -(-rated.count() // TEXTS_PER_TASK)
    return rated.repartition(tasks) if tasks > 1 else rated


def fit(rated: DataFrame, text_col: str = "review_text", rating_col: str = "rating", regularisation: float = 0.005) -> PipelineModel:
    """Learn the probabilities of a negative, neutral and positive text from rated ones.

    A rating between two classes counts for both, by its distance: 8 of 10 is
    six tenths positive and four tenths neutral.  So the expected rating of
    the predicted probabilities is the one that reviewers gave.
    """
    lean = F.least(F.greatest(F.col(rating_col) / 5 - 1, F.lit(-1.0)), F.lit(1.0))
    parts = F.array(F.struct(F.when(lean < 0, 0.0).otherwise(2.0).alias("class"), F.abs(lean).alias("weight")),
                    F.struct(F.lit(1.0).alias("class"), (1 - F.abs(lean)).alias("weight")))
    usable = _dealt(rated).where(F.col(rating_col).isNotNull() & ~is_blank(F.col(text_col))).select(F.col(text_col).alias("text"), parts.alias("parts"))
    # One empty text of each class, so that the model knows all three whatever the ratings.
    empty = rated.sparkSession.createDataFrame([("", [(float(i), 1.0)]) for i in range(len(CLASSES))], "text string, parts array<struct<class:double,weight:double>>")
    terms = HashingTF(inputCol="terms", outputCol="term_vector", numFeatures=TERM_SLOTS, binary=True)
    # A text's terms are found once, then shared by its classes.
    rows = terms.transform(_with_terms(usable.unionByName(empty), "text")).select("term_vector", F.explode("parts").alias("part")).select(
        "term_vector", "part.*").where("weight > 0")
    classes = LogisticRegression(featuresCol="term_vector", labelCol="class", weightCol="weight", family="multinomial", regParam=regularisation,
                                 standardization=False, maxIter=60, probabilityCol="class_probability", rawPredictionCol="class_score", predictionCol="likeliest")
    return PipelineModel([terms, classes.fit(rows)])


def predict(model: PipelineModel, df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Add ``negative``, ``neutral``, ``positive`` and ``predicted_rating`` (0 to 10), from the text alone."""
    scored = model.transform(_with_terms(df, text_col)).withColumn("p", vector_to_array("class_probability"))
    named = scored.select(*df.columns, *[F.col("p")[i].alias(name) for i, name in enumerate(CLASSES)])
    return named.withColumn("predicted_rating", F.round((F.col("positive") - F.col("negative") + 1) * 5, 2))
