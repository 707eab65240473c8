import math

import numpy as np
import pytest

from quarry.plans import catalog_sql as CS
from quarry.plans import features as FE
from quarry.plans import models as MD
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    (CS.nations_per_region_sql, CS.NATIONS_PER_REGION_SQL_SQL),
    (CS.customers_without_orders, CS.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (CS.lineitem_revenue_stage, CS.LINEITEM_REVENUE_STAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, sf_dir()), duck, sql)


def test_regression_metrics(spark, duck):
    rows = np.array(duck.execute("""SELECT l_quantity, l_discount, l_extendedprice FROM lineitem WHERE l_quantity IS NOT NULL
        AND l_discount IS NOT NULL AND l_extendedprice IS NOT NULL""").fetchall(), float)
    a = np.column_stack([np.ones(len(rows)), rows[:, :2]])
    coef, *_ = np.linalg.lstsq(a, rows[:, 2], rcond=None)
    pred = a @ coef
    res = rows[:, 2] - pred
    want = {"mse": (res ** 2).mean(), "mae": np.abs(res).mean(),
            "r2": 1 - (res ** 2).sum() / ((rows[:, 2] - rows[:, 2].mean()) ** 2).sum()}
    got = {r.metric: r.value for r in CS.price_regression_metrics(spark, sf_dir()).collect()}
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-6)
    assert math.isclose(got["rmse"], math.sqrt(want["mse"]), rel_tol=1e-6)


def test_column_similarity_estimate(spark):
    r = FE.column_similarity_estimate(spark, sf_dir()).collect()[0]
    assert r.pairs > 0 and r.mean_abs_error < 0.2


def test_cluster_label_scores(spark):
    rows = {r.label: r for r in MD.cluster_label_scores(spark, sf_dir()).collect()}
    assert "weighted" in rows
    assert all(0 <= r.precision <= 1 and 0 <= r.recall <= 1 for r in rows.values())
