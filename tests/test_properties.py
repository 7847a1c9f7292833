"""Properties: INN readings against plain Python, and results that do not depend on
how the work is partitioned."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from formtally.functions import inn
from formtally.plans import jobs
from frames import spark_rows

LONG_MAX = 2**63 - 1


def lenient_python(text):
    if text is None:
        return None
    m = re.match(r"\s*([+-]?[0-9]+)", text)
    if not m:
        return 0
    value = int(m.group(1))
    return max(min(value, LONG_MAX), -LONG_MAX - 1)


TEXTS = st.lists(
    st.one_of(st.none(), st.text(alphabet=" \t+-0123456789abc", max_size=24)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_lenient_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(inn.lenient_integer("x")).collect()]
    assert got == [lenient_python(t) for t in texts]


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            dense = jobs.report_dense(spark, sf001)
            keyed = jobs.report_keyed(spark, sf001)
            results.append((spark_rows(dense, dense.columns), spark_rows(keyed, keyed.columns)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
