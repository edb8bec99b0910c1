"""Jobs over a folder of stored tables: each takes ``(spark, root)`` and returns a DataFrame.

These are the entry points a scheduler calls. They only read tables and pass
fixed parameters (clock values, seeds, viewer, site) to the operators, so every
job reads the whole tables and its work grows with them.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import (
    accounts,
    audience,
    bursts,
    catalog,
    classify,
    communities,
    compare,
    differences,
    entities,
    export,
    images,
    ingest,
    interactions,
    photos,
    search,
    ranking,
    retention,
    sampling,
    sightings,
    similarity,
    sketches,
    summary,
    text_index,
)
from postlens.operators import hashtag_sets as sets
from postlens.plans import report
from postlens.session import work_dir
from postlens.sources.tables import read_table
from postlens.streaming import sessions, standing, streams

# Parameters used when a job is run over a stored archive without arguments.
DEFAULT_TAG = "vorlux"
REPORT_AS_OF = "2026-07-01T00:00:00Z"
CATALOG_CUT = "2026-06-19T00:00:00Z"
DEFAULT_VIEWER = "pale_archivist"
DEFAULT_SITE = "http://localhost"


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


# --- entity counts, edges and indexes --------------------------------------------


def count_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return entities.count_hashtags(_posts(spark, root))


def count_mentions(spark: SparkSession, root: str) -> DataFrame:
    return entities.count_mentions(_posts(spark, root))


def count_urls(spark: SparkSession, root: str) -> DataFrame:
    return entities.count_urls(_posts(spark, root))


def count_domains(spark: SparkSession, root: str) -> DataFrame:
    return entities.count_domains(_posts(spark, root))


def count_media(spark: SparkSession, root: str) -> DataFrame:
    return entities.count_media(_posts(spark, root))


def photo_counts(spark: SparkSession, root: str) -> DataFrame:
    return entities.photo_counts(_posts(spark, root))


def photo_refs(spark: SparkSession, root: str) -> DataFrame:
    return entities.photo_refs(_posts(spark, root))


def hashtag_edgelist(spark: SparkSession, root: str) -> DataFrame:
    return entities.hashtag_edgelist(_posts(spark, root))


def mention_edgelist(spark: SparkSession, root: str) -> DataFrame:
    return entities.mention_edgelist(_posts(spark, root))


def distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    return entities.distinct_posts(_posts(spark, root))


def hashtag_index(spark: SparkSession, root: str) -> DataFrame:
    return entities.hashtag_index(_posts(spark, root))


def mention_index(spark: SparkSession, root: str) -> DataFrame:
    return entities.mention_index(_posts(spark, root))


def photo_index(spark: SparkSession, root: str) -> DataFrame:
    return entities.photo_index(_posts(spark, root))


def hashtag_user_reach(spark: SparkSession, root: str) -> DataFrame:
    return entities.hashtag_user_reach(_posts(spark, root))


def posts_for_hashtag(spark: SparkSession, root: str, tag: str = DEFAULT_TAG) -> DataFrame:
    return entities.posts_for_hashtag(_posts(spark, root), tag)


# --- accounts ----------------------------------------------------------------------


def count_followers(spark: SparkSession, root: str) -> DataFrame:
    return accounts.count_followers(_posts(spark, root))


def follow_ratio(spark: SparkSession, root: str) -> DataFrame:
    return accounts.follow_ratio(_posts(spark, root))


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    return accounts.author_activity(_posts(spark, root))


def mention_degrees(spark: SparkSession, root: str) -> DataFrame:
    return accounts.mention_degrees(_posts(spark, root))


def mentioned_account_state(spark: SparkSession, root: str) -> DataFrame:
    return sightings.mentioned_account_state(_posts(spark, root))


# --- ranked lists ------------------------------------------------------------------


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_hashtags(_posts(spark, root))


def top_mentions(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_mentions(_posts(spark, root))


def top_domains(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_domains(_posts(spark, root))


def top_urls(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_urls(_posts(spark, root))


def top_follower_accounts(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_follower_accounts(_posts(spark, root))


def top_follow_ratios(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_follow_ratios(_posts(spark, root))


def count_retweets(spark: SparkSession, root: str) -> DataFrame:
    return ranking.count_retweets(_posts(spark, root))


# --- comparisons and summaries -----------------------------------------------------


def compare_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return compare.compare_hashtags(
        _posts(spark, root), read_table(spark, root, "searches"), read_table(spark, root, "compare_requests")
    )


def combined_audience(spark: SparkSession, root: str) -> DataFrame:
    """Store the archive's daily author summaries, then answer all comparison requests from them."""
    store = work_dir(spark, "author_summaries")
    audience.add_author_summaries(_posts(spark, root), store, "archive")
    asked = compare.request_datasets(read_table(spark, root, "compare_requests"), read_table(spark, root, "searches"))
    return audience.combined_audience(audience.read_author_summaries(spark, store), asked)


def dataset_overlap(spark: SparkSession, root: str) -> DataFrame:
    return compare.dataset_overlap(_posts(spark, root))


def archive_differences(spark: SparkSession, root: str) -> DataFrame:
    return differences.archive_differences(_posts(spark, root), read_table(spark, root, "posts_copy"))


def dataset_summary(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return summary.dataset_summary(_posts(spark, root), read_table(spark, root, "searches"), as_of)


def hourly_post_volume(spark: SparkSession, root: str) -> DataFrame:
    return summary.hourly_post_volume(_posts(spark, root))


# --- catalog -----------------------------------------------------------------------


def catalog_state(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_state(read_table(spark, root, "catalog_changes"))


def catalog_apply_changes(spark: SparkSession, root: str, cut: str = CATALOG_CUT) -> DataFrame:
    return catalog.catalog_apply_changes(
        read_table(spark, root, "searches"), read_table(spark, root, "catalog_changes"), cut
    )


def visible_datasets(spark: SparkSession, root: str, viewer: str | None = DEFAULT_VIEWER) -> DataFrame:
    return catalog.visible_datasets(read_table(spark, root, "searches"), viewer)


def published_feed(spark: SparkSession, root: str, site: str = DEFAULT_SITE) -> DataFrame:
    return catalog.published_feed(read_table(spark, root, "searches"), site)


def search_progress(spark: SparkSession, root: str) -> DataFrame:
    return catalog.search_progress(read_table(spark, root, "catalog_changes"))


def purge_deleted_searches(spark: SparkSession, root: str) -> DataFrame:
    """Store the archive by search in a fresh folder, then remove the deleted searches from it."""
    store = work_dir(spark, "archive")
    retention.create_archive_store({name: read_table(spark, root, name) for name in retention.STORED}, store)
    return retention.purge_deleted_searches(spark, store, read_table(spark, root, "catalog_changes"), "first")


# --- exports and samples -----------------------------------------------------------


def posts_csv_export(spark: SparkSession, root: str) -> DataFrame:
    return export.posts_csv_export(_posts(spark, root))


def export_post_json(spark: SparkSession, root: str) -> DataFrame:
    return export.export_post_json(_posts(spark, root))


def extract_post_ids(spark: SparkSession, root: str) -> DataFrame:
    return export.extract_post_ids(_posts(spark, root))


def resample_posts(spark: SparkSession, root: str) -> DataFrame:
    return sampling.resample_posts(_posts(spark, root), read_table(spark, root, "sample_requests"))


def sample_draws(spark: SparkSession, root: str) -> DataFrame:
    return sampling.sample_draws(_posts(spark, root), read_table(spark, root, "searches"))


# --- photos and near-duplicates ------------------------------------------------------


def _fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fingerprints")


def image_matches(spark: SparkSession, root: str) -> DataFrame:
    return similarity.image_matches(_fingerprints(spark, root))


def approx_image_matches(spark: SparkSession, root: str) -> DataFrame:
    return similarity.approx_image_matches(_fingerprints(spark, root))


def image_groups(spark: SparkSession, root: str) -> DataFrame:
    return photos.image_groups(_fingerprints(spark, root))


def image_group_stats(spark: SparkSession, root: str) -> DataFrame:
    return photos.image_group_stats(photos.image_groups(_fingerprints(spark, root)), _posts(spark, root))


def photo_matches(spark: SparkSession, root: str) -> DataFrame:
    return photos.photo_matches(photos.image_groups(_fingerprints(spark, root)))


def top_image_groups(spark: SparkSession, root: str) -> DataFrame:
    return photos.top_image_groups(image_group_stats(spark, root))


def fetch_media_checksums(spark: SparkSession, root: str) -> DataFrame:
    return photos.fetch_media_checksums(_posts(spark, root), read_table(spark, root, "media_files"))


def missing_media(spark: SparkSession, root: str) -> DataFrame:
    return photos.missing_media(_posts(spark, root), read_table(spark, root, "media_files"))


# --- networks ------------------------------------------------------------------------


def mention_components(spark: SparkSession, root: str) -> DataFrame:
    return communities.mention_components(_posts(spark, root))


def mention_cores(spark: SparkSession, root: str) -> DataFrame:
    return communities.mention_cores(_posts(spark, root))


def mention_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return communities.mention_pagerank(_posts(spark, root))


def hashtag_label_propagation(spark: SparkSession, root: str) -> DataFrame:
    return communities.hashtag_label_propagation(_posts(spark, root))


def hashtag_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    return communities.hashtag_topic_clusters(_posts(spark, root))


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return interactions.hashtag_cooccurrence(_posts(spark, root))


def repost_cascades(spark: SparkSession, root: str) -> DataFrame:
    return interactions.repost_cascades(_posts(spark, root))


def coordinated_reposts(spark: SparkSession, root: str) -> DataFrame:
    return interactions.coordinated_reposts(_posts(spark, root))


def pseudonymised_export(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Without a ``secret`` each export gets one of its own, and pseudonyms differ between exports."""
    return interactions.pseudonymised_export(_posts(spark, root), secret or secrets.token_hex(32))


def hashtag_bursts(spark: SparkSession, root: str) -> DataFrame:
    return bursts.hashtag_bursts(read_table(spark, root, "live_posts"))


def hashtag_sets(spark: SparkSession, root: str) -> DataFrame:
    return sets.hashtag_sets(read_table(spark, root, "live_posts"))


# --- deliveries and search collection -----------------------------------------------


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quarantine_report(
        read_table(spark, root, "post_lines"), read_table(spark, root, "searches")
    )


def ingest_post_files(spark: SparkSession, root: str) -> DataFrame:
    """Posts parsed from the delivered raw lines of known searches."""
    return ingest.ingest_post_files(read_table(spark, root, "post_lines"), read_table(spark, root, "searches"))


def merge_post_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The archive after the delivery of the raw lines."""
    return ingest.merge_post_delivery(_posts(spark, root), ingest_post_files(spark, root))


def refresh_counts_after_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Store the archive's hashtag counts, then rewrite those of the searches that the delivery replaces."""
    store = work_dir(spark, "hashtag_counts")
    ingest.write_hashtag_counts(_posts(spark, root), store)
    ingest.write_hashtag_counts(ingest_post_files(spark, root), store)
    return ingest.read_hashtag_counts(spark, store)


def collect_search_datasets(spark: SparkSession, root: str) -> DataFrame:
    return search.collect_search_datasets(_posts(spark, root), read_table(spark, root, "searches"))


def search_term_yield(spark: SparkSession, root: str) -> DataFrame:
    """Index the archive, then look up every term of the saved searches."""
    store = work_dir(spark, "text_index")
    text_index.add_to_index(_posts(spark, root), store, "archive")
    return text_index.search_term_yield(spark, store, read_table(spark, root, "searches"))


# --- approximate statistics and classifiers -----------------------------------------


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_authors(_posts(spark, root))


def approx_heavy_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_heavy_hashtags(_posts(spark, root))


def approx_follower_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_follower_quantiles(_posts(spark, root))


def lang_classifier(spark: SparkSession, root: str) -> DataFrame:
    return classify.lang_classifier(_posts(spark, root))


def sensitive_classifier(spark: SparkSession, root: str) -> DataFrame:
    return classify.sensitive_classifier(_posts(spark, root))


# --- stored photo files ---------------------------------------------------------------


def image_inventory(spark: SparkSession, root: str) -> DataFrame:
    return images.image_inventory(read_table(spark, root, "media_files"))


def image_hashes(spark: SparkSession, root: str) -> DataFrame:
    return images.image_hashes(read_table(spark, root, "media_files"))


def match_media(spark: SparkSession, root: str) -> DataFrame:
    return photos.match_media(_posts(spark, root), read_table(spark, root, "media_files"))


# --- streams -----------------------------------------------------------------------------
# Each job consumes a stored table's own files as a stream, with an available-now
# trigger, and returns the published result table.


def _table_path(root: str, name: str) -> str:
    """A stored table as a pattern, since a stream takes a single file only through one."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    out = streams.new_run_folder(spark, "stream_hashtag_counts")
    return streams.run_entity_counts(spark, _table_path(root, "posts"), out, "hashtag", _posts(spark, root).schema)


def stream_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    out = streams.new_run_folder(spark, "stream_mention_counts")
    return streams.run_entity_counts(spark, _table_path(root, "posts"), out, "mention", _posts(spark, root).schema)


def stream_top_retweets(spark: SparkSession, root: str) -> DataFrame:
    out = streams.new_run_folder(spark, "stream_top_retweets")
    return streams.run_top_retweets(spark, _table_path(root, "posts"), out, _posts(spark, root).schema)


def stream_catalog_state(spark: SparkSession, root: str) -> DataFrame:
    out = streams.new_run_folder(spark, "stream_catalog_state")
    return streams.run_catalog_state(
        spark, _table_path(root, "catalog_changes"), out, read_table(spark, root, "catalog_changes").schema
    )


def stream_hourly_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Lines count at their earliest delivery, so the stored ones are replayed in order of arrival."""
    out, lines = streams.new_run_folder(spark, "stream_hourly_hashtags"), read_table(spark, root, "post_lines")
    streams.stage_in_order(lines, f"{out}/input", 6, "arrived_at", ["path", "line_no"])
    return streams.run_hourly_hashtags(spark, f"{out}/input", read_table(spark, root, "searches"), out, lines.schema)


def stream_standing_searches(spark: SparkSession, root: str) -> DataFrame:
    """Follow the archive's own files and return the datasets after the last of them."""
    posts = streams.read_stream(spark, _table_path(root, "posts"), _posts(spark, root).schema)
    return standing.run_standing_searches(posts, read_table(spark, root, "searches"), streams.new_run_folder(spark, "standing_searches"))


def stream_account_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Replay the live posts in order of arrival and return every account's sessions."""
    out, posts = streams.new_run_folder(spark, "stream_account_sessions"), read_table(spark, root, "live_posts")
    streams.stage_in_order(posts, f"{out}/input", 6, "arrived_at", ["post_id"])
    stream = streams.read_stream(spark, f"{out}/input", spark.read.parquet(f"{out}/input").schema)
    return sessions.run_account_sessions(stream, out)


# --- whole reports -------------------------------------------------------------------


def _write_report(spark: SparkSession, root: str) -> str:
    """Write every search's report files to a fresh folder and return it."""
    out = streams.new_run_folder(spark, "report")
    results = report.full_report(
        _posts(spark, root), read_table(spark, root, "searches"), _fingerprints(spark, root),
        read_table(spark, root, "media_files"), REPORT_AS_OF,
    )
    report.write_report(results, out)
    return out


def run_full_report(spark: SparkSession, root: str) -> DataFrame:
    """Write every standard result of every search; returns the files written per search and result."""
    return report.written_files(spark, _write_report(spark, root))


def export_bundle_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Write every search's report files to a fresh folder and list the shareable ones."""
    return report.bundle_manifest(spark, _write_report(spark, root))


def summary_page_data(spark: SparkSession, root: str) -> DataFrame:
    return report.summary_page_data(
        _posts(spark, root), read_table(spark, root, "searches"), _fingerprints(spark, root)
    )


def populate_search_index(spark: SparkSession, root: str) -> DataFrame:
    return report.search_index(_posts(spark, root), photos.image_groups(_fingerprints(spark, root)))
