import os

import pytest

from sparkwright.plans import clustering, ratings, text


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [text.word_count, text.document_frequency, ratings.top_products,
                                   ratings.max_normalized_rating, clustering.assign_clusters])
def test_no_python_in_hot_paths(spark, data_dir, build):
    plan = plan_of(build(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_review_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(ratings.top_products(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "received_at" not in scan and "file_name" not in scan


def test_user_mean_is_not_a_window(spark, data_dir):
    plan = plan_of(ratings.normalize_ratings(spark, os.path.join(data_dir, "sf0.001")))
    assert "Window" not in plan


def test_scoring_does_not_join_points_to_points(spark, data_dir):
    plan = plan_of(clustering.point_silhouette(spark, os.path.join(data_dir, "sf0.001")))
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_word_count_aggregates_before_the_shuffle(spark, data_dir):
    plan = plan_of(text.word_count(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_count" in plan
