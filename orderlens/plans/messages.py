"""Message jobs: term counts and the naive Bayes spam filter with cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import is_test, split_hash
from orderlens.operators import text as T
from orderlens.session import artifact_dir
from orderlens.sources.tables import read_table

TEST_SHARE = 25  # percent of labeled messages held out
FOLDS = 5


def message_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every lower-cased term of two or more letters, digits or underscores."""
    m = read_table(spark, data_dir, "messages")
    return T.term_counts(m, "message_id", "text")


def spam_model_and_scores(spark: SparkSession, data_dir: str):
    m = read_table(spark, data_dir, "messages").select("message_id", "text", "label")
    m = m.withColumn("_test", is_test(F.col("message_id"), TEST_SHARE)).withColumn(T.MODEL, F.lit(0))
    terms = T.term_counts(m, "message_id", "text").withColumn(T.MODEL, F.lit(0))
    train = m.where(F.col("label").isNotNull() & ~F.col("_test"))
    model = T.fit_naive_bayes(terms.join(train.select("message_id"), "message_id"), train, "message_id", "label")
    targets = m.where(F.col("_test") | F.col("label").isNull())
    scored = model.score(terms, targets, "message_id")
    out = scored.select("message_id", "label", "score", (F.col("score") > 0).cast("int").alias("predicted"))
    return model, out


def spam_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Naive Bayes spam filter: scores held-out and unreviewed messages.

    Saves the fitted term table and writes the held-out accuracy.
    """
    model, out = spam_model_and_scores(spark, data_dir)
    target = out_dir or artifact_dir(spark, "spam_filter")
    model.weights.write.mode("overwrite").parquet(f"{target}/term_table")
    model.priors.write.mode("overwrite").parquet(f"{target}/priors")
    (out.where(F.col("label").isNotNull())
     .agg(F.count(F.lit(1)).alias("rows"), F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"))
     .write.mode("overwrite").json(f"{target}/test_accuracy"))
    return out


def spam_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy of the spam filter on reviewed messages.

    Terms are counted once; each fold's model subtracts its own messages from the totals.
    """
    m = read_table(spark, data_dir, "messages").where(F.col("label").isNotNull()).select("message_id", "text", "label")
    m = m.withColumn("fold", (split_hash(F.col("message_id")) % FOLDS).cast("int")).withColumn(T.MODEL, F.col("fold"))
    terms = T.term_counts(m, "message_id", "text").join(m.select("message_id", T.MODEL), "message_id")
    model = T.fit_leaving_out(terms, m, "message_id", "label", FOLDS)
    scored = model.score(terms, m, "message_id")
    return scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label") == (F.col("score") > 0).cast("int")).cast("double")).alias("accuracy"))
