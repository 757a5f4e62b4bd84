"""Applicant, candidate and house-sale jobs against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from orderlens.plans import applicants as J
from orderlens.plans import applicants_sql as S
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

CASES = [
    (J.credit_rule_labels, S.CREDIT_RULE_LABELS_SQL, ["application_id"]),
    (J.exam_pass_labels, S.EXAM_PASS_LABELS_SQL, ["candidate_id"]),
    (J.neuron_score, S.NEURON_SCORE_SQL, ["candidate_id"]),
    (J.classifier_accuracy, S.CLASSIFIER_ACCURACY_SQL, ["school"]),
    (J.model_loss, S.MODEL_LOSS_SQL, ["school"]),
    (J.confusion_matrix, S.CONFUSION_MATRIX_SQL, ["school", "actual", "predicted"]),
    (J.classification_report, S.CLASSIFICATION_REPORT_SQL, ["school", "row_label"]),
    (J.class_balance, S.CLASS_BALANCE_SQL, ["school"]),
    (J.roc_curve, S.ROC_CURVE_SQL, ["school", "threshold"]),
    (J.roc_auc, S.ROC_AUC_SQL, ["school"]),
    (J.pr_curve, S.PR_CURVE_SQL, ["school", "threshold"]),
    (J.confident_predictions, S.CONFIDENT_PREDICTIONS_SQL, ["candidate_id"]),
    (J.regression_error, S.REGRESSION_ERROR_SQL, None),
    (J.r2_score, S.R2_SCORE_SQL, None),
    (J.holdout_split, S.HOLDOUT_SPLIT_SQL, ["application_id"]),
    (J.stratified_split, S.STRATIFIED_SPLIT_SQL, ["candidate_id"]),
    (J.validation_split, S.VALIDATION_SPLIT_SQL, ["application_id"]),
    (J.class_weights, S.CLASS_WEIGHTS_SQL, ["hired"]),
    (J.target_encode, S.TARGET_ENCODE_SQL, ["candidate_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_applicant_job_matches_sql(spark, fn, sql, key, sf):
    d = sf_dir(sf)
    assert_same(fn(spark, d), duck(d), sql, key, rel=1e-7, abs_=1e-9)


def test_neuron_known_answer(spark):
    df = spark.createDataFrame([(5, 60)], "mid_score int, final_score int")
    x = F.array(F.col("mid_score").cast("double"), F.col("final_score").cast("double"))
    from orderlens.functions.columns import sigmoid
    z = 0.4 * F.col("mid_score") + 0.6 * F.col("final_score") - 20
    r = df.select(z.alias("z"), sigmoid(z).alias("s")).first()
    assert abs(r["z"] - 18) < 1e-12 and abs(r["s"] - 0.99999998477) < 1e-10


def test_random_oversample_balances(spark):
    d = sf_dir("sf0.01")
    out = J.random_oversample(spark, d)
    counts = {r["hired"]: r["count"] for r in out.groupBy("hired").count().collect()}
    assert len(counts) == 2 and len(set(counts.values())) == 1
    base = out.where("copy = 0")
    copies = out.where("copy = 1")
    # every copy carries the features of an original minority row
    assert copies.join(base, ["candidate_id", "hired", "school", "years_experience"], "left_anti").count() == 0
    again = J.random_oversample(spark, d)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
