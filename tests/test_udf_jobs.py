import pytest

from quarry.plans import udf_jobs as U
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    (U.part_name_words, U.PART_NAME_WORDS_SQL),
    (U.flag_charge_means, U.FLAG_CHARGE_MEANS_SQL),
    (U.nation_mean_balance, U.NATION_MEAN_BALANCE_SQL),
    (U.order_line_price_deviation, U.ORDER_LINE_PRICE_DEVIATION_SQL),
    (U.order_price_gap, U.ORDER_PRICE_GAP_SQL),
    (U.document_token_stage, U.DOCUMENT_TOKEN_STAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, sf_dir()), duck, sql)


def test_brand_number_odd_values():
    assert U._brand_number("Brand#13") == 13
    assert U._brand_number("Brand#") is None and U._brand_number(None) is None and U._brand_number("x") is None
