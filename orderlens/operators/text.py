"""Text terms and a multinomial naive Bayes classifier as relational jobs.

Terms are counted per (document, term); the model is a table of per-term log-odds
with class priors; scoring joins document terms with that table and sums.  The term
join is an equi-join on the term, where AQE splits partitions of very common terms,
and nothing is gathered per class or per document on the driver.

Several models can be fitted in one pass, one per value of a `model` column (for
example the folds of a cross-validation); the per-model totals and priors hold one
row per model and are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import terms_of

MODEL = "model"


def term_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, n): occurrences of each lower-cased term; null or empty text gives no rows."""
    return (docs.select(id_col, F.explode(terms_of(F.col(text_col))).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("n")))


@dataclass
class NaiveBayesModel:
    """Per (model, term) log-odds of class 1 over class 0, and per-model prior log-odds."""

    weights: DataFrame  # model, term, log_odds
    priors: DataFrame  # model, prior

    def score(self, doc_terms: DataFrame, docs: DataFrame, id_col: str) -> DataFrame:
        """Adds `score` = prior log-odds + sum of n x log-odds over the document's known terms.

        `doc_terms` (id, model, term, n) and `docs` (id, model, ...) say which model scores
        which document; terms outside the model's vocabulary are ignored.
        """
        contrib = (doc_terms.join(self.weights, [MODEL, "term"])
                   .groupBy(id_col, MODEL).agg(F.sum(F.col("n") * F.col("log_odds")).alias("_s")))
        out = docs.join(F.broadcast(self.priors), MODEL, "left").join(contrib, [id_col, MODEL], "left")
        return out.withColumn("score", F.col("prior") + F.coalesce(F.col("_s"), F.lit(0.0))).drop("_s", "prior")


def fit_naive_bayes(doc_terms: DataFrame, labels: DataFrame, id_col: str, label: str) -> NaiveBayesModel:
    """Multinomial naive Bayes with add-one smoothing of terms and unsmoothed priors.

    `doc_terms` is (id, model, term, n) and `labels` (id, model, label) for the training
    documents of each model.  P(t|c) = (count of t in c + 1) / (terms in c + |V|) with V
    the terms of that model's training documents.
    """
    return _from_counts(*_class_counts(doc_terms, labels, id_col, label))


def fit_leaving_out(doc_terms: DataFrame, labels: DataFrame, id_col: str, label: str, folds: int) -> NaiveBayesModel:
    """One model per fold 0, 1, ..., each learned from the documents of all other folds.

    `model` names each document's own fold.  Terms are counted once per fold; a model's counts are
    the totals less its own fold's.
    """
    def without_own(counts: DataFrame, keys: list[str]) -> DataFrame:
        numbers = [c for c in counts.columns if c not in (MODEL, *keys)]
        own = F.map_from_entries(F.collect_list(F.struct(MODEL, F.struct(*numbers))))  # one entry per fold
        total = counts.groupBy(*keys).agg(own.alias("_own"), *(F.sum(c).alias(c) for c in numbers))
        each = total.withColumn(MODEL, F.explode(F.array(*map(F.lit, range(folds)))))
        left = {c: F.col(c) - F.coalesce(F.col("_own")[F.col(MODEL)][c], F.lit(0)) for c in numbers}
        return each.withColumns(left).drop("_own").where(sum(F.col(c) for c in numbers) > 0)

    terms, docs = _class_counts(doc_terms, labels, id_col, label)
    return _from_counts(without_own(terms, ["term"]), without_own(docs, []))


def _class_counts(doc_terms: DataFrame, labels: DataFrame, id_col: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Per model: occurrences of each term, and documents, in class 1 and class 0."""
    lab = labels.select(id_col, MODEL, F.col(label).cast("int").alias("_y"))
    terms = (doc_terms.join(lab, [id_col, MODEL]).groupBy(MODEL, "term").agg(
        F.sum(F.when(F.col("_y") == 1, F.col("n")).otherwise(0)).alias("c1"),
        F.sum(F.when(F.col("_y") == 0, F.col("n")).otherwise(0)).alias("c0")))
    return terms, lab.groupBy(MODEL).agg(F.count_if(F.col("_y") == 1).alias("d1"), F.count_if(F.col("_y") == 0).alias("d0"))


def _from_counts(counts: DataFrame, docs: DataFrame) -> NaiveBayesModel:
    totals = counts.groupBy(MODEL).agg(F.sum("c1").alias("t1"), F.sum("c0").alias("t0"),
                                       F.count(F.lit(1)).alias("v"))
    n = F.col("d1") + F.col("d0")
    priors = docs.select(MODEL, (F.log(F.col("d1") / n) - F.log(F.col("d0") / n)).alias("prior"))
    weights = counts.join(F.broadcast(totals), MODEL).select(
        MODEL, "term", (F.log((F.col("c1") + 1) / (F.col("t1") + F.col("v")))
                        - F.log((F.col("c0") + 1) / (F.col("t0") + F.col("v")))).alias("log_odds"))
    return NaiveBayesModel(weights, priors)
