"""Message jobs against reference SQL, and the term rules on hand-made text."""

import pytest

from orderlens.operators.text import term_counts
from orderlens.plans import messages as J
from orderlens.plans import messages_sql as S
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_term_counts_match_sql(spark, sf):
    d = sf_dir(sf)
    assert_same(J.message_term_counts(spark, d), duck(d), S.MESSAGE_TERM_COUNTS_SQL, ["message_id", "term"])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_spam_filter_matches_sql(spark, sf, scratch_dir):
    d = sf_dir(sf)
    assert_same(J.spam_filter(spark, d, out_dir=f"{scratch_dir}/spam_{sf}"), duck(d), S.SPAM_FILTER_SQL,
                ["message_id"], rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_spam_cross_validate_matches_sql(spark, sf):
    d = sf_dir(sf)
    assert_same(J.spam_cross_validate(spark, d), duck(d), S.SPAM_CROSS_VALIDATE_SQL, ["fold"])


def test_term_rules(spark):
    rows = [(1, "İstanbul 100% a  b\tOK ok"), (2, None), (3, ""), (4, "Çok güzel_1 x")]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {(r["id"], r["term"]): r["n"] for r in term_counts(df, "id", "text").collect()}
    assert got == {(1, "stanbul"): 1, (1, "100"): 1, (1, "ok"): 2, (4, "çok"): 1, (4, "güzel_1"): 1}
