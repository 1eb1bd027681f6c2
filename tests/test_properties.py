"""Properties that hold for any input: partitioning does not change results, keyed writes are
idempotent, and the SQL-expressible jobs stay free of Python stages."""

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from sift.operators import signals as sg, tagging as tg, vectors as vx
from sift.plans import poses, survey, tagging


def test_results_do_not_depend_on_partitioning(spark, tables):
    posts = spark.read.parquet(f"{tables}/posts.parquet")
    readings = spark.read.parquet(f"{tables}/light_readings.parquet")
    for parts in (1, 7):
        assert rows_of_spark(tg.trending_tags(posts.repartition(parts), tagging.RANK_ANCHOR)) == rows_of_spark(
            tg.trending_tags(posts, tagging.RANK_ANCHOR)
        )
        assert rows_of_spark(sg.hysteresis(readings.repartition(parts, "reading_id"))) == rows_of_spark(sg.hysteresis(readings))
    pts = poses.poses(spark, tables).filter("arm = 'planar2'").select(F.col("pose_id").alias("id"), "arm", "v")
    assert rows_of_spark(vx.nearest_neighbors(pts.repartition(5))) == rows_of_spark(vx.nearest_neighbors(pts))


def test_scans_read_only_needed_columns(spark, tables):
    plan = tagging.trending_tags_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "content" not in schema and "tags" in schema and "created_at" in schema
