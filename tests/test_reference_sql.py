"""Every job with reference SQL returns the same multiset of rows."""

import pytest

from answerscope import jobs
from answerscope.reference_sql import oracle_queries
from tests.compare import diff, duck_rows, spark_rows

CASES = sorted(oracle_queries().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, small_folder, name, sql):
    df = getattr(jobs, name)(spark, small_folder)
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(duck, sql, columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (
        f"{name}: {len(got)} rows vs {len(want)}; only in job {only_spark}; only in SQL {only_sql}"
    )
