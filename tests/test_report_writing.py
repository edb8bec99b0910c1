"""Reports of many searches: results are written side by side and their files listed at once."""

import threading

from pyspark.sql import functions as F

from postlens.plans import report


def test_results_are_written_side_by_side(spark, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def write(df, path):
        both.wait()
        df.write.partitionBy("dataset_id").json(path)

    monkeypatch.setattr(report, "WRITERS", {"media_groups": write, "media_checksums": write})
    rows = spark.range(3).select(F.col("id").alias("dataset_id"), F.lit("x").alias("file"))
    report.write_report({"media_groups": rows, "media_checksums": rows}, str(tmp_path / "report"))
    written = report.written_files(spark, str(tmp_path / "report"))
    assert {(r.dataset_id, r.result) for r in written.collect()} == {
        (i, name) for i in range(3) for name in ("media_groups", "media_checksums")
    }


def test_files_of_all_results_are_listed_in_one_job(spark, tmp_path):
    out, searches = str(tmp_path / "report"), 40
    rows = spark.range(searches).select(F.col("id").alias("dataset_id"), F.lit("x").alias("value"))
    for name in ("hashtags", "mentions", "tweets_json"):
        rows.coalesce(1).write.partitionBy("dataset_id").text(f"{out}/{name}")
    for list_files, results in ((report.written_files, 3), (report.bundle_manifest, 2)):
        group = f"listing {list_files.__name__}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            files = list_files(spark, out)
            jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(jobs) == 1
        assert files.count() == searches * results


def test_a_report_without_rows_has_no_files(spark, tmp_path):
    none = spark.createDataFrame([], "dataset_id long, hashtag string, count long")
    report.write_report({"hashtags": none}, str(tmp_path / "report"))
    assert report.written_files(spark, str(tmp_path / "report")).isEmpty()
    assert report.bundle_manifest(spark, str(tmp_path / "report")).isEmpty()
