"""Bronze sources follow the files that land in their folder."""

from pyspark.sql import functions as F

from camadas.sources.bronze import register_source


def test_registration_sees_new_files_and_columns(spark, tmp_path):
    path = f"{tmp_path}/landed.parquet"
    spark.range(3).write.parquet(path)
    table = register_source(spark, str(tmp_path), "landed")
    assert spark.table(table).count() == 3
    spark.range(2).write.mode("append").parquet(path)
    assert spark.table(register_source(spark, str(tmp_path), "landed")).count() == 5
    spark.range(4).withColumn("extra", F.lit("x")).write.parquet(f"{tmp_path}/next/landed.parquet")
    assert spark.table(register_source(spark, f"{tmp_path}/next", "landed")).columns == ["id", "extra"]
