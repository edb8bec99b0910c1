"""What the summary page shows, and the whole photo job."""

from __future__ import annotations

from postlens.plans import jobs


def test_summary_page_repeats_its_sources(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = jobs.summary_page_data(spark, root).collect()
    shown = lambda name: sorted((r.dataset_id, r["rank"], r.key, r.value) for r in rows if r.section == name)
    tags = jobs.top_hashtags(spark, root).collect()
    assert shown("top_hashtags") == sorted((t.dataset_id, t["rank"], t.hashtag, str(t["count"])) for t in tags)
    groups = jobs.top_image_groups(spark, root).collect()
    assert shown("image_groups") == sorted((g.dataset_id, g["rank"], g.file, str(g.total)) for g in groups)
    assert {"catalog", "retweets", "sample", "top_urls"} <= {r.section for r in rows}


def test_photo_groups_hold_stored_files_of_posts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    groups = jobs.match_media(spark, root).collect()
    refs = {(r.dataset_id, r.file) for r in jobs.photo_refs(spark, root).select("dataset_id", "file").collect()}
    assert {(g.dataset_id, g.file) for g in groups} <= refs
    assert all((g.dataset_id, g.group_id) in refs and g.group_id <= g.file for g in groups)
