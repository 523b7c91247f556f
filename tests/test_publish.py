import os

from starmart.operators.publish import publish_table, publish_view


def test_published_table_is_swapped_whole_and_old_version_kept(spark, scratch_dir):
    v1, v2 = os.path.join(scratch_dir, "v1"), os.path.join(scratch_dir, "v2")
    first = publish_table(spark, spark.range(5).toDF("id"), "publish_test", v1)
    assert first.count() == 5
    reader = spark.table("publish_test")
    second = publish_table(spark, spark.range(3).toDF("id"), "publish_test", v2)
    assert second.count() == 3
    assert spark.table("publish_test").count() == 3
    assert os.path.isdir(v1) and os.path.isdir(v2)
    assert reader.count() in (3, 5)


def test_view_reads_its_source_on_every_use(spark, scratch_dir):
    path = os.path.join(scratch_dir, "src")
    spark.range(2).write.parquet(path)
    view = publish_view(spark, "publish_view_test", f"SELECT * FROM parquet.`{path}`")
    assert view.count() == 2
    spark.range(3).write.mode("append").parquet(path)
    assert spark.table("publish_view_test").count() == 5
    assert not spark.catalog.getTable("publish_view_test").isTemporary
    assert spark.newSession().table("publish_view_test").count() == 5
