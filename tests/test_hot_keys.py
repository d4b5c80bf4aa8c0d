"""Data skew tests for queries that must emit every pair for a hot key holding a third of all rows."""

from devtide.plans.graphs.collaborators import similar_developers
from devtide.plans.qa.joins import user_question_join
from tests.support import (
    max_task_row_fraction,
    make_timestamp,
    create_cluster_like_session,
    write_tables,
)


def test_hot_user_join_output_is_distributed_across_tasks(spark, tmp_path):
    users = [
        {"seq": seq, "id": seq if seq % 3 else 0, "record_ts": make_timestamp()}
        for seq in range(9000)
    ]
    posts = [user | {"post_type_id": 1, "owner_user_id": user["id"]} for user in users]
    pairs_df = user_question_join(
        create_cluster_like_session(spark),
        write_tables(tmp_path, qa_users=users, qa_posts=posts),
    )
    assert pairs_df.count() == 3000**2 + 6000
    assert max_task_row_fraction(pairs_df) < 0.25


def test_hot_repo_developer_pairs_are_distributed_across_tasks(spark, tmp_path):
    def get_repo_ids(developer_id):
        return (
            [1, 2, 3]
            if developer_id % 3 == 0
            else [10 * developer_id + offset for offset in range(3)]
        )

    profiles = [
        {
            "line_no": i,
            "id": i,
            "commit_list": [{"repo_id": repo_id} for repo_id in get_repo_ids(i)],
        }
        for i in range(6000)
    ]
    pairs_df = similar_developers(
        create_cluster_like_session(spark),
        write_tables(tmp_path, dev_profiles=profiles),
    )
    assert pairs_df.count() == 2000 * 1999 // 2
    assert max_task_row_fraction(pairs_df) < 0.25
