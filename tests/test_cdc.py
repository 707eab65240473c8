from quarry.plans import cdc as C
from tests.compare import assert_same
from tests.conftest import sf_dir


def test_statements_match_sql(spark, duck):
    assert_same(C.cdc_statements(spark, sf_dir()), duck, C.CDC_STATEMENTS_SQL)


def _camel(name):
    parts = name.split("_")
    return parts[0] + "".join(p[0].upper() + p[1:] for p in parts[1:] if p)


def _rows(duck):
    return duck.execute("""SELECT DISTINCT ON (log_file, log_pos) * FROM row_changes
        WHERE entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE') ORDER BY log_file, log_pos""").fetchall()


def test_entity_maps_brute_force(spark, duck):
    want = sorted((r[0], r[1], r[4], tuple(sorted((_camel(c["name"]), c["value"]) for c in r[8])))
                  for r in _rows(duck) if r[6] in ("INSERT", "UPDATE") and r[8])
    got = sorted((r.log_file, r.log_pos, r.table_name, tuple(sorted(r.entity.items())))
                 for r in C.cdc_entity_maps(spark, sf_dir()).collect())
    assert got == want


def _key(image):
    return ",".join(c["value"] for c in image if c["is_key"] and c["value"] is not None)


def replay_brute(rows):
    tables = {}
    for lf, lp, _, sch, tbl, _, et, before, after in rows:
        t = tables.setdefault((sch, tbl), {})
        if et == "INSERT":
            t[_key(after)] = ({c["name"]: c["value"] for c in after}, lf, lp)
        elif et == "DELETE":
            t.pop(_key(before or []), None)
        else:
            kb = _key(before or [])
            if kb in t:
                del t[kb]
                t[_key(after)] = ({c["name"]: c["value"] for c in after}, lf, lp)
    return sorted((s, tb, k, tuple(sorted(v[0].items())), v[1], v[2]) for (s, tb), t in tables.items() for k, v in t.items())


def test_replay_brute_force(spark, duck):
    want = replay_brute(_rows(duck))
    got = sorted((r.schema_name, r.table_name, r.row_key, tuple(sorted(r.columns.items())), r.log_file, r.log_pos)
                 for r in C.cdc_replay_tables(spark, sf_dir()).collect())
    assert got == want


def test_replay_key_change_chain(spark):
    def img(k, v):
        return [{"name": "id", "value": k, "is_key": True, "updated": False},
                {"name": "v", "value": v, "is_key": False, "updated": False}]
    log = [("I", None, img("1", "a")), ("U", img("1", "a"), img("2", "b")), ("U", img("2", "b"), img("3", "c")),
           ("U", img("9", "x"), img("4", "d")), ("D", img("3", "c"), None), ("I", None, img("3", "e")),
           ("U", img("3", "e"), img("1", "f")), ("U", img("5", "z"), img("5", "y"))]
    names = {"I": "INSERT", "U": "UPDATE", "D": "DELETE"}
    rows = []
    for i, (k, b, a) in enumerate(log):
        rows.append(("f1", i, None, "s", "t", "ROWDATA", names[k], b or [], a or []))
    from quarry.operators.cdc import replay
    from quarry.session import cut_lineage
    schema = spark.read.parquet(f"{sf_dir()}/row_changes.parquet").schema
    import datetime
    df = spark.createDataFrame([(r[0], r[1], datetime.datetime(2026, 3, 1), *r[3:]) for r in rows], schema)
    got = sorted((r.row_key, r.columns["v"], r.log_pos) for r in replay(df, cut_lineage).collect())
    assert got == [("1", "f", 6)]


def test_keys_with_nulls_stay_apart(spark):
    import datetime

    from quarry.operators.cdc import replay
    from quarry.session import cut_lineage
    schema = spark.read.parquet(f"{sf_dir()}/row_changes.parquet").schema

    def img(a, b):
        return [{"name": "a", "value": a, "is_key": True, "updated": True}, {"name": "b", "value": b, "is_key": True, "updated": True}]
    rows = [("f", i, datetime.datetime(2026, 3, 1), "s", "t", "ROWDATA", "INSERT", [], img(*k)) for i, k in enumerate([(None, "x"), ("x", None)])]
    assert replay(spark.createDataFrame(rows, schema), cut_lineage).count() == 2


def test_row_history_brute_force(spark, duck):
    current, want = {}, {}
    for lf, lp, at, sch, tbl, _, et, before, after in _rows(duck):
        old, new = (sch, tbl, _key(before or [])), (sch, tbl, _key(after or []))
        if et != "INSERT":
            if old not in current:
                continue
            want[current.pop(old)][1] = at
        if et != "DELETE":
            if new in current:
                want[current[new]][1] = at
            current[new] = (lf, lp)
            want[lf, lp] = [at, None, new[2], tuple(sorted((c["name"], c["value"]) for c in after))]
    got = {(r.log_file, r.log_pos): [r.valid_from, r.valid_to, r.row_key, tuple(sorted(r.columns.items()))]
           for r in C.cdc_row_history(spark, sf_dir()).collect()}
    assert got == want
