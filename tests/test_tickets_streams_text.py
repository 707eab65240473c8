import pytest

from quarry.plans import text as X
from tests.conftest import sf_dir


def test_blocked_total(spark, duck):
    n = duck.execute("""SELECT count(*) FROM (SELECT unnest(string_split(text, ' ')) AS w FROM documents)
                        WHERE w IN ('a', 'b', 'c')""").fetchone()[0]
    assert X.blocked_word_total(spark, sf_dir()).collect()[0].dropped == n


def test_digits_end_at_the_text_end(spark):
    from quarry.functions.text import is_digits
    rows = spark.createDataFrame([("12",), ("",), ("12\u0085",), ("12\u2028",), ("12\n",), ("1a",)], "token string")
    assert [r[0] for r in rows.select(is_digits("token")).collect()] == [True, True, False, False, False, False]


def _messages(spark, *values):
    import datetime
    return spark.createDataFrame([(0, i, datetime.datetime(2026, 3, 1), v) for i, v in enumerate(values)],
                                 "kafka_partition int, kafka_offset long, ts timestamp, value string")
