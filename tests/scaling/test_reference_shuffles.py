"""Test that only foreign key checks with many violations shuffle the rows."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, md5

from servicebay.operators.joins import with_memberships
from servicebay.session import settings
from tests.support import assert_same_rows, get_executed_plan


def test_only_foreign_key_with_many_violations_needs_shuffle_join(spark):
    df = spark.range(20_000).select(
        md5(F.hex("id")).alias("plate"), col("id").alias("owner")
    )
    lookups = {
        "has_vehicle": df.where("owner < 5000").select("plate"),
        "has_owner": df.where("owner > 0").select("owner"),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        flagged_df = with_memberships(df, lookups)
        assert get_executed_plan(flagged_df).count("SortMergeJoin") == 1
        assert_same_rows(flagged_df.agg(*map(count_if, lookups)), [(5_000, 19_999)])
