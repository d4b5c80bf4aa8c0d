"""Registry of built-in queries by name. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from devtide.plans.graphs.collaborators import similar_developers
from devtide.plans.graphs.ecosystems import tag_communities
from devtide.plans.graphs.follows import (
    follow_components,
    follow_reciprocity,
    follower_pagerank,
    language_follow_distance,
)
from devtide.plans.languages.adoption import language_peer_adoption
from devtide.plans.languages.developers import (
    developer_cohort_retention,
    language_pairs,
)
from devtide.plans.languages.geography import (
    country_language_trend,
    language_commit_rhythm,
)
from devtide.plans.languages.repos import (
    language_license_rollup,
    repo_contributor_concentration,
    top_repos_by_language,
)
from devtide.plans.languages.survival import language_repo_survival
from devtide.plans.languages.trends import (
    approx_active_developers,
    language_code_vs_questions,
    language_commit_trend,
    language_migration,
    language_share_by_year,
)
from devtide.plans.maps.countries import (
    country_geocode,
    country_heat_layer,
    country_summary,
)
from devtide.plans.maps.grid_clusters import marker_cluster_layers
from devtide.plans.maps.heat import heat_grid, heat_intensity, viewport_filter
from devtide.plans.maps.hotspots import map_hotspots
from devtide.plans.maps.places import location_resolution
from devtide.plans.maps.radius_clusters import marker_radius_clusters
from devtide.plans.maps.regions import region_language_mix, region_tag
from devtide.plans.models.forecast import tag_volume_forecast
from devtide.plans.models.profiles import repo_language_model, suspicious_profile_model
from devtide.plans.models.questions import accepted_answer_model, question_tag_model
from devtide.plans.models.recommendations import language_recommendations
from devtide.plans.models.segments import developer_segments
from devtide.plans.models.themes import question_topics
from devtide.plans.profiles.adhoc import sql_answer_as_json
from devtide.plans.profiles.crawl import profile_counter_audit, profile_json_scan
from devtide.plans.profiles.exports import profile_dump_to_csv, users_external_table
from devtide.plans.profiles.flatten import (
    commits_unnest,
    location_override,
    repos_unnest,
    table_preview,
    users_flatten,
)
from devtide.plans.profiles.flow import profile_dump_to_sql
from devtide.plans.profiles.store import profile_recrawl_upsert
from devtide.plans.qa.answers import tag_answer_stats, tag_top_answerers
from devtide.plans.qa.dumps import last_n_records, posts_xml_scan, users_xml_scan
from devtide.plans.qa.exports import posts_avro_export
from devtide.plans.qa.history import user_location_history
from devtide.plans.qa.joins import (
    active_users_by_location,
    approx_askers_by_location_tag,
    join_coverage,
    location_counts,
    question_location_asof,
    tag_location_counts,
    user_question_join,
)
from devtide.plans.qa.messages import joined_from_json, topic_health, topic_preview
from devtide.plans.qa.quality import dump_attribute_quality, post_link_audit
from devtide.plans.qa.replay import topic_replay
from devtide.plans.qa.tags import (
    approx_view_quantiles,
    country_tag_specialities,
    frequent_tag_sets,
    rising_tags,
    tag_monthly_trend,
)
from devtide.streaming.counts import (
    stream_counts_resume,
    stream_location_counts,
    stream_tag_counts,
)
from devtide.streaming.flows import qa_dumps_to_tag_counts
from devtide.streaming.heat import stream_heat_grid
from devtide.streaming.intake import posts_dump_to_topics, users_dump_to_topic
from devtide.streaming.join import topics_to_joined_stream
from devtide.streaming.leaders import stream_heavy_tags, stream_top_tags_by_location
from devtide.streaming.log_flow import log_landing_to_archive
from devtide.streaming.logs import (
    log_intake_to_topic,
    log_rolling_files,
    stream_log_error_rates,
)
from devtide.streaming.posts import (
    stream_post_dedup,
    stream_posting_sessions,
    stream_tag_windows,
    stream_unanswered_questions,
)
from devtide.streaming.threads import stream_question_threads
from devtide.streaming.typed_topics import questions_stream, users_stream
from devtide.streaming.users import stream_users_upsert

QUERIES = {
    query.__name__: query
    for query in (
        # Questions and answers
        tag_answer_stats,
        tag_top_answerers,
        posts_xml_scan,
        users_xml_scan,
        last_n_records,
        posts_avro_export,
        user_location_history,
        user_question_join,
        location_counts,
        tag_location_counts,
        approx_askers_by_location_tag,
        join_coverage,
        active_users_by_location,
        question_location_asof,
        topic_preview,
        topic_replay,
        joined_from_json,
        topic_health,
        dump_attribute_quality,
        post_link_audit,
        tag_monthly_trend,
        rising_tags,
        country_tag_specialities,
        approx_view_quantiles,
        frequent_tag_sets,
        # Streams
        stream_location_counts,
        stream_tag_counts,
        stream_counts_resume,
        qa_dumps_to_tag_counts,
        stream_heat_grid,
        posts_dump_to_topics,
        users_dump_to_topic,
        topics_to_joined_stream,
        stream_top_tags_by_location,
        stream_heavy_tags,
        log_intake_to_topic,
        log_rolling_files,
        log_landing_to_archive,
        stream_log_error_rates,
        stream_tag_windows,
        stream_post_dedup,
        stream_posting_sessions,
        stream_unanswered_questions,
        stream_question_threads,
        questions_stream,
        users_stream,
        stream_users_upsert,
        # Profiles
        sql_answer_as_json,
        profile_json_scan,
        profile_counter_audit,
        profile_dump_to_csv,
        users_external_table,
        users_flatten,
        repos_unnest,
        commits_unnest,
        location_override,
        table_preview,
        profile_recrawl_upsert,
        profile_dump_to_sql,
        # Languages
        language_pairs,
        developer_cohort_retention,
        country_language_trend,
        language_commit_rhythm,
        top_repos_by_language,
        language_license_rollup,
        repo_contributor_concentration,
        language_share_by_year,
        language_migration,
        language_commit_trend,
        approx_active_developers,
        language_code_vs_questions,
        language_peer_adoption,
        language_repo_survival,
        # Maps
        country_summary,
        country_heat_layer,
        country_geocode,
        marker_cluster_layers,
        viewport_filter,
        heat_intensity,
        heat_grid,
        map_hotspots,
        location_resolution,
        marker_radius_clusters,
        region_tag,
        region_language_mix,
        # Graphs
        similar_developers,
        tag_communities,
        follower_pagerank,
        follow_components,
        language_follow_distance,
        follow_reciprocity,
        # Models
        tag_volume_forecast,
        suspicious_profile_model,
        repo_language_model,
        question_tag_model,
        accepted_answer_model,
        language_recommendations,
        developer_segments,
        question_topics,
    )
}
