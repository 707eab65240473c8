import pytest

from quarry.plans import evaluation as EV
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    (EV.lineitem_correlations, EV.LINEITEM_CORRELATIONS_SQL),
    (EV.length_quality_curve, EV.LENGTH_QUALITY_CURVE_SQL),
    (EV.movie_rating_means, EV.MOVIE_RATING_MEANS_SQL),
    (EV.popularity_ranking_metrics, EV.POPULARITY_RANKING_METRICS_SQL),
    (EV.label_silhouette, EV.LABEL_SILHOUETTE_SQL),
    (EV.basket_multilabel_metrics, EV.BASKET_MULTILABEL_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, sf_dir()), duck, sql)


def _chi2(table):
    rows = sorted({r for r, _ in table})
    cols = sorted({c for _, c in table})
    n = sum(table.values())
    rt = {r: sum(v for (a, _), v in table.items() if a == r) for r in rows}
    ct = {c: sum(v for (_, b), v in table.items() if b == c) for c in cols}
    stat = sum((table.get((r, c), 0) - rt[r] * ct[c] / n) ** 2 / (rt[r] * ct[c] / n) for r in rows for c in cols)
    return stat, (len(rows) - 1) * (len(cols) - 1)


def test_status_zip_independence(spark, duck):
    cells = duck.execute("""SELECT status, zip, count(*) FROM (SELECT DISTINCT view_id, status, zip FROM page_views)
                            WHERE zip IS NOT NULL GROUP BY 1, 2""").fetchall()
    stat, dof = _chi2({(a, b): c for a, b, c in cells})
    r = EV.status_zip_independence(spark, sf_dir()).collect()[0]
    assert r.dof == dof and abs(r.statistic - stat) <= 1e-6 * stat
    assert 0 <= r.p_value <= 1


def test_chi_square_selection(spark, duck):
    got = {r.feature: r for r in EV.lineitem_chi_square_selection(spark, sf_dir()).collect()}
    for f in ["l_linestatus", "l_tax", "l_discount", "l_quantity"]:
        cells = duck.execute(f"""SELECT CAST({f} AS VARCHAR), l_returnflag, count(*) FROM lineitem
            WHERE l_returnflag IS NOT NULL AND l_linestatus IS NOT NULL AND l_tax IS NOT NULL AND l_discount IS NOT NULL
            AND l_quantity IS NOT NULL GROUP BY 1, 2""").fetchall()
        stat, dof = _chi2({(a, b): c for a, b, c in cells})
        assert got[f].dof == dof and abs(got[f].statistic - stat) <= 1e-6 * max(stat, 1)
    assert sum(r.selected for r in got.values()) == 2
