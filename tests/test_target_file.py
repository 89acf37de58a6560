from depotline.plans.proposals import attainment_by_target_file, target_attainment

from .conftest import assert_same_rows, data_dir


def test_targets_from_a_file_count_like_the_stored_ones(spark, tmp_path):
    targets = spark.read.parquet(data_dir("sf0.01") + "/team_targets.parquet")
    targets.write.option("header", True).csv(f"{tmp_path}/targets")
    got = attainment_by_target_file(spark, data_dir("sf0.01"), f"{tmp_path}/targets").collect()
    assert len(got) == targets.count()
    assert_same_rows(got, target_attainment(spark, data_dir("sf0.01")).collect())
