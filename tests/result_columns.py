"""Expected output schema of each query: the column names and types that downstream consumers rely on."""

RESULT_COLUMNS = {
    "tag_answer_stats": "tag string, questions bigint, answered bigint, accepted bigint, median_wait_ms double",
    "tag_top_answerers": (
        "tag string, place int, user_id bigint, answers bigint, total_score bigint, display_name string, "
        "location string"
    ),
    "posts_xml_scan": (
        "line_no bigint, status string, id bigint, post_type_id bigint, parent_id bigint, accepted_answer_id bigint, "
        "creation_date string, score bigint, view_count bigint, body string, owner_user_id bigint, "
        "owner_display_name string, last_editor_user_id bigint, last_editor_display_name string, "
        "last_edit_date string, last_activity_date string, answer_count bigint, comment_count bigint, "
        "favorite_count bigint, community_owned_date string, content_license string, tags string"
    ),
    "users_xml_scan": (
        "line_no bigint, status string, id bigint, reputation bigint, creation_date string, display_name string, "
        "last_access_date string, about_me string, views bigint, up_votes bigint, down_votes bigint, "
        "account_id bigint, website_url string, location string"
    ),
    "last_n_records": "line_no bigint, from_end bigint, line string",
    "posts_avro_export": (
        "id bigint, post_type_id bigint, parent_id bigint, accepted_answer_id bigint, creation_date string, "
        "score bigint, view_count bigint, body string, owner_user_id bigint, owner_display_name string, "
        "last_editor_user_id bigint, last_editor_display_name string, last_edit_date string, "
        "last_activity_date string, answer_count bigint, comment_count bigint, favorite_count bigint, "
        "community_owned_date string, content_license string, tags string"
    ),
    "user_location_history": (
        "user_id bigint, period_no int, location string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "records bigint"
    ),
    "user_question_join": (
        "user_seq bigint, question_seq bigint, user_id bigint, question_id bigint, post_type_id bigint, "
        "question_creation_date string, question_view_count bigint, question_tags string, user_reputation bigint, "
        "user_last_access_date string, user_location string"
    ),
    "location_counts": "user_location string, location_count bigint",
    "tag_location_counts": "user_location string, tag string, tag_count bigint",
    "approx_askers_by_location_tag": "user_location string, tag string, tag_count bigint, askers bigint",
    "join_coverage": "month_start date, outcome string, question_rows bigint, pairs bigint, max_partners bigint",
    "active_users_by_location": (
        "location string, users bigint, active_users bigint, active_share double, mean_reputation double"
    ),
    "question_location_asof": (
        "question_seq bigint, question_id bigint, owner_user_id bigint, user_seq bigint, location string, "
        "reputation bigint, age_seconds bigint"
    ),
    "topic_preview": "seq bigint, record_ts timestamp_ntz, msg_key string, msg_value string",
    "topic_replay": "topic string, msg_offset bigint, record_ts timestamp_ntz, msg_key string, msg_value string",
    "joined_from_json": (
        "seq bigint, user_id bigint, question_id bigint, post_type_id bigint, question_creation_date string, "
        "question_view_count bigint, question_tags string, user_reputation bigint, user_last_access_date string, "
        "user_location string"
    ),
    "topic_health": (
        "topic string, sent_date date, messages bigint, malformed bigint, repeats bigint, late bigint, "
        "late_over_day bigint, max_late_seconds bigint"
    ),
    "dump_attribute_quality": (
        "dump string, attribute string, usable bigint, absent bigint, empty bigint, not_a_number bigint, "
        "in_bad_record bigint"
    ),
    "post_link_audit": "link string, verdict string, posts bigint, example_id bigint",
    "tag_monthly_trend": (
        "tag string, month_start date, questions bigint, month_share double, previous_questions bigint, "
        "three_month_questions bigint"
    ),
    "rising_tags": "place int, tag string, recent bigint, earlier bigint, growth double",
    "country_tag_specialities": "country string, tag string, questions bigint, quotient double",
    "approx_view_quantiles": "tag string, questions bigint, p50 bigint, p90 bigint, p99 bigint",
    "frequent_tag_sets": "tag_set string, set_size int, questions bigint, support double, lift double",
    "stream_location_counts": "user_location string, location_count bigint, msg_key string, msg_value string",
    "stream_tag_counts": "user_location string, tag string, tag_count bigint, msg_key string, msg_value string",
    "stream_counts_resume": "topic string, user_location string, tag string, total bigint",
    "qa_dumps_to_tag_counts": "user_location string, tag string, tag_count bigint",
    "stream_heat_grid": (
        "language string, cell_x bigint, cell_y bigint, points bigint, weight_sum double, heat double, "
        "last_ts timestamp_ntz"
    ),
    "posts_dump_to_topics": (
        "topic string, msg_key string, msg_value string, id bigint, post_type_id bigint, owner_user_id bigint, "
        "score bigint, body string, tags string"
    ),
    "users_dump_to_topic": (
        "topic string, msg_value string, id bigint, reputation bigint, display_name string, account_id bigint, "
        "website_url string, location string"
    ),
    "topics_to_joined_stream": (
        "user_id bigint, question_id bigint, post_type_id bigint, question_creation_date string, "
        "question_view_count bigint, question_tags string, user_reputation bigint, user_last_access_date string, "
        "user_location string"
    ),
    "stream_top_tags_by_location": "user_location string, place int, tag string, tag_count bigint",
    "stream_heavy_tags": "user_location string, tag string, tag_count bigint, total_count bigint",
    "log_intake_to_topic": (
        "seq bigint, pos int, topic string, basename string, host string, header_count int, body string"
    ),
    "log_rolling_files": "basename string, event_count bigint, line_count bigint, byte_count bigint, file_count bigint",
    "log_landing_to_archive": "stage string, basename string, records bigint, byte_count bigint",
    "stream_log_error_rates": (
        "hour_start timestamp_ntz, basename string, event_count bigint, error_count bigint, error_share double"
    ),
    "stream_tag_windows": "window_start date, tag string, questions bigint, total_views bigint",
    "stream_post_dedup": (
        "id bigint, record_ts timestamp_ntz, post_type_id bigint, owner_user_id bigint, score bigint, tags string"
    ),
    "stream_posting_sessions": (
        "user_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, posts bigint, questions bigint, "
        "answers bigint"
    ),
    "stream_unanswered_questions": "question_id bigint, asked_ts timestamp_ntz, owner_user_id bigint, tags string",
    "stream_question_threads": (
        "question_id bigint, tags string, answers bigint, answerers bigint, answer_score bigint, "
        "best_answer_id bigint, accepted boolean, last_ts timestamp_ntz"
    ),
    "questions_stream": (
        "seq bigint, record_ts timestamp_ntz, id bigint, post_type_id bigint, creation_date string, "
        "view_count bigint, owner_user_id bigint, tags string"
    ),
    "users_stream": (
        "seq bigint, record_ts timestamp_ntz, id bigint, reputation bigint, last_access_date string, location string"
    ),
    "stream_users_upsert": (
        "id bigint, seq bigint, record_ts timestamp_ntz, reputation bigint, display_name string, "
        "last_access_date string, location string, first_seen timestamp_ntz, records bigint"
    ),
    "sql_answer_as_json": "json_row string",
    "profile_json_scan": (
        "line_no bigint, status string, id bigint, login string, location string, hirable boolean, followers bigint, "
        "follower_items string, repo_entries int, commit_entries int"
    ),
    "profile_counter_audit": (
        "counter_name string, verdict string, profile_rows bigint, total_gap bigint, max_gap bigint"
    ),
    "profile_dump_to_csv": "target string, record_text string",
    "users_external_table": (
        "hirable boolean, public_repos bigint, is_suspicious boolean, updated_at string, id bigint, blog string, "
        "followers bigint, location string, follower_list string, type string, commit_list string, bio string, "
        "commits bigint, company string, following_list string, public_gists bigint, name string, created_at string, "
        "email string, followings bigint, login string, repo_list string"
    ),
    "users_flatten": (
        "line_no bigint, hirable boolean, public_repos bigint, is_suspicious boolean, updated_at string, id bigint, "
        "blog string, followers bigint, location string, follower_list string, type string, commit_list string, "
        "bio string, commits bigint, company string, following_list string, public_gists bigint, name string, "
        "created_at string, email string, following bigint, login string, repo_list string"
    ),
    "repos_unnest": (
        "line_no bigint, user_id bigint, pos int, fork boolean, license string, has_wiki boolean, description string, "
        "language string, default_branch string, created_at string, forks_count bigint, updated_at string, "
        "pushed_at string, full_name string, open_issues bigint, stargazers_count bigint, owner_id bigint, id bigint, "
        "size bigint"
    ),
    "commits_unnest": (
        "line_no bigint, user_id bigint, pos int, repo_id bigint, repo_owner_id bigint, commit_at string, "
        "committer_id bigint, message string, repo_description string, generate_at string, author_id bigint, "
        "repo_name string"
    ),
    "location_override": "line_no bigint, id bigint, login string, company string, location string",
    "table_preview": (
        "line_no bigint, hirable boolean, public_repos bigint, is_suspicious boolean, updated_at string, id bigint, "
        "blog string, followers bigint, location string, type string, bio string, commits bigint, company string, "
        "public_gists bigint, name string, created_at string, email string, following bigint, login string"
    ),
    "profile_recrawl_upsert": (
        "id bigint, login string, location string, followers bigint, updated_at string, repo_rows bigint, "
        "commit_rows bigint, outcome string"
    ),
    "profile_dump_to_sql": (
        "route string, id bigint, followings bigint, location string, owned_repos bigint, authored_commits bigint"
    ),
    "language_pairs": "language_a string, language_b string, developers bigint, jaccard double, lift double",
    "developer_cohort_retention": (
        "cohort_year int, active_year int, cohort_size bigint, active_developers bigint, retention double"
    ),
    "country_language_trend": (
        "country string, created_year int, language string, developers bigint, country_share double"
    ),
    "language_commit_rhythm": "language string, commits bigint, office_share double, weekend_share double",
    "top_repos_by_language": "language string, place int, repo_id bigint, full_name string, stars bigint",
    "language_license_rollup": (
        "grouped_by string, language string, license string, repos bigint, forks bigint, stars bigint, "
        "median_size double"
    ),
    "repo_contributor_concentration": (
        "repo_id bigint, commits bigint, authors bigint, top_author_id bigint, top_share double, core_authors bigint"
    ),
    "language_share_by_year": (
        "created_year int, language string, repos bigint, developers bigint, repo_share double, "
        "previous_share double, year_rank int"
    ),
    "language_migration": "to_year int, from_language string, to_language string, developers bigint, move_share double",
    "language_commit_trend": "month_start date, language string, commits bigint, authors bigint, repos bigint",
    "approx_active_developers": "language string, month_start date, month_authors bigint, year_authors bigint",
    "language_code_vs_questions": "slug string, month_start date, repos bigint, questions bigint",
    "language_peer_adoption": (
        "language string, adoption_year int, peers bigint, candidates bigint, adopters bigint, adoption_rate double"
    ),
    "language_repo_survival": (
        "language string, age_days int, at_risk bigint, abandoned bigint, still_active bigint, survival double"
    ),
    "country_summary": "country string, developers bigint, languages string",
    "country_heat_layer": (
        "country string, lat double, lng double, x double, y double, developers bigint, intensity double"
    ),
    "country_geocode": "country string, developers bigint, lat double, lng double",
    "marker_cluster_layers": (
        "zoom int, cell_x bigint, cell_y bigint, markers bigint, lat double, lng double, top_region string, "
        "top_language string"
    ),
    "viewport_filter": "point_id bigint, lat double, lng double, weight double, x double, y double",
    "heat_intensity": "cell_x bigint, cell_y bigint, heat double, intensity double",
    "heat_grid": (
        "zoom int, cell_x bigint, cell_y bigint, points bigint, pixel_x bigint, pixel_y bigint, weight_sum double, "
        "heat double"
    ),
    "map_hotspots": "cell_lat int, cell_lng int, cells bigint, points bigint, lat double, lng double",
    "location_resolution": "location string, developers bigint, country string, method string",
    "marker_radius_clusters": (
        "zoom int, cluster_id bigint, parent_id bigint, markers bigint, lat double, lng double, anchor_lat double, "
        "anchor_lng double"
    ),
    "region_tag": "point_id bigint, lat double, lng double, language string, region_name string",
    "region_language_mix": "region_name string, language string, markers bigint, region_share double",
    "similar_developers": "id_a bigint, id_b bigint, shared_repos bigint, jaccard double",
    "tag_communities": "tag string, questions bigint, community string, community_size bigint",
    "follower_pagerank": "id bigint, follower_count bigint, following_count bigint, score double",
    "follow_components": "id bigint, component_id bigint, component_size bigint",
    "language_follow_distance": "language string, hops int, developers bigint",
    "follow_reciprocity": "id bigint, following_count bigint, returned bigint, reciprocity double",
    "tag_volume_forecast": "tag string, month_start date, history_questions bigint, actual bigint, forecast double",
    "suspicious_profile_model": "id bigint, held_out boolean, is_suspicious boolean, score double",
    "repo_language_model": "repo_id bigint, held_out boolean, language string, predicted_language string",
    "question_tag_model": "id bigint, held_out boolean, first_tag string, predicted_tag string",
    "accepted_answer_model": "id bigint, held_out boolean, accepted boolean, score double",
    "language_recommendations": "id bigint, place int, language string, score double",
    "developer_segments": "id bigint, repos bigint, segment int, distance double",
    "question_topics": "theme int, top_words string, month_start date, questions bigint, month_share double",
}
