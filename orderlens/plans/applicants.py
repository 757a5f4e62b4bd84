"""Jobs over credit applications, candidates and house sales: rule labels, fixed scores,
splits, class balancing and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import exam_probability, exam_weighted_score, is_test, sigmoid
from orderlens.operators import metrics as M
from orderlens.operators import prep as P
from orderlens.sources.tables import read_table


def approval_rule(score="credit_score", income="income", default="has_default"):
    """Approved when score > 650, income > 5 and no default (all strict)."""
    return ((F.col(score) > 650) & (F.col(income) > 5.0) & (F.col(default) == 0)).cast("int")


def risk_rule(income="income", debt="debt"):
    """Risky when income < 6 and debt > 70 (both strict)."""
    return ((F.col(income) < 6.0) & (F.col(debt) > 70.0)).cast("int")


def credit_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval and risk labels of every credit application from threshold rules."""
    a = read_table(spark, data_dir, "credit_applications")
    return a.select("application_id", approval_rule().alias("approved"), risk_rule().alias("risky"))


def exam_pass_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted exam score (0.4 mid + 0.6 final, exact) and pass flag (>= 50)."""
    c = read_table(spark, data_dir, "candidates")
    w = exam_weighted_score()
    return c.select("candidate_id", w.alias("weighted_score"), (w >= 50.0).cast("int").alias("passed"))


def neuron_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed sigmoid neuron: z = 0.4 mid + 0.6 final - 20, score = sigmoid(z)."""
    c = read_table(spark, data_dir, "candidates")
    weights, bias = F.array(F.lit(0.4), F.lit(0.6)), F.lit(-20.0)
    x = F.array(F.col("mid_score").cast("double"), F.col("final_score").cast("double"))
    z = F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v) + bias
    return c.select("candidate_id", z.alias("z"), sigmoid(z).alias("score"))


def exam_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled candidates scored by the fixed exam score: school, y, p, pred."""
    c = read_table(spark, data_dir, "candidates").where(F.col("hired").isNotNull())
    p = exam_probability()
    return c.select("school", F.col("hired").alias("y"), p.alias("p"), (p >= 0.5).cast("int").alias("pred"))


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the fixed exam score as a hiring classifier, per school."""
    return M.accuracy(exam_scored(spark, data_dir), ["school"])


def model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy and squared error of the fixed exam score, per school."""
    return M.model_loss(exam_scored(spark, data_dir), ["school"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted hiring counts per school, empty cells included."""
    return M.confusion_matrix(exam_scored(spark, data_dir), ["school"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, f1, support and averages per school."""
    return M.classification_report(exam_scored(spark, data_dir), ["school"])


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples, positives, predicted positives and positive share per school."""
    return M.class_balance(exam_scored(spark, data_dir), ["school"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the fixed exam score per school."""
    return M.roc_curve(exam_scored(spark, data_dir), ["school"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the fixed exam score per school."""
    return M.roc_auc(exam_scored(spark, data_dir), ["school"])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of the fixed exam score per school."""
    return M.pr_curve(exam_scored(spark, data_dir), ["school"])


def confident_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates whose exam score is at least 0.8 confident either way."""
    c = read_table(spark, data_dir, "candidates")
    p = exam_probability()
    conf = F.greatest(p, F.lit(1.0) - p)
    return c.select("candidate_id", p.alias("p"), (p >= 0.5).cast("int").alias("predicted"),
                    conf.alias("confidence")).where(F.col("confidence") >= 0.8)


def _price_guess():
    return F.lit(2500.0) * F.col("area") + F.lit(40000.0) * F.col("rooms")


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and mean residual of a fixed linear price guess."""
    h = read_table(spark, data_dir, "house_sales").withColumn("_guess", _price_guess())
    return M.regression_error(h, "price", "_guess")


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination of the fixed linear price guess."""
    h = read_table(spark, data_dir, "house_sales").withColumn("_guess", _price_guess())
    return M.r2_score(h, "price", "_guess")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each credit application's side of the seeded hash split (test share about 0.2)."""
    a = read_table(spark, data_dir, "credit_applications")
    return P.holdout_split(a.select("application_id"), "application_id")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled candidates split so each hired class keeps a 0.2 test share."""
    c = read_table(spark, data_dir, "candidates").where(F.col("hired").isNotNull())
    return P.stratified_split(c.select("candidate_id", "hired"), "candidate_id", "hired").select(
        "candidate_id", "hired", "is_test")


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 20% of training applications in id order are held out for validation."""
    a = read_table(spark, data_dir, "credit_applications")
    train = a.where(~is_test(F.col("application_id"))).select("application_id")
    return P.validation_split(train, "application_id")


def _labeled_training_candidates(spark, data_dir) -> DataFrame:
    c = read_table(spark, data_dir, "candidates").where(F.col("hired").isNotNull())
    return c.where(~is_test(F.col("candidate_id")))


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training candidates with minority hired rows drawn with replacement until balanced."""
    c = _labeled_training_candidates(spark, data_dir).select("candidate_id", "hired", "school", "years_experience")
    return P.random_oversample(c, "hired", "candidate_id")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency weight of each hired class among labeled candidates."""
    c = read_table(spark, data_dir, "candidates")
    return P.class_weights(c, "hired")


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's school replaced by the school's hiring rate in training rows."""
    c = read_table(spark, data_dir, "candidates")
    train = _labeled_training_candidates(spark, data_dir)
    return P.target_encode(c.select("candidate_id", "school"), train, "school", "hired", "school_hired_rate").select(
        "candidate_id", "school", "school_hired_rate")
