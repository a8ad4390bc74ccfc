"""Physical plans stay in the JVM and never pair every row with every row."""

import re

import pytest

from relata.plans import chess, checks, messaging, people, shop

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    messaging.top_sender_per_recipient, messaging.top_sender_to_user, messaging.message_counts_by_sender,
    messaging.distinct_senders_per_recipient, messaging.contacts_union, messaging.daypart_labels,
    messaging.format_message_dates, messaging.calendar_presence, messaging.message_names_view,
    people.age_years_column, people.average_user_age, people.birthday_weekdays, people.birthdays_in_months,
    people.users_by_id_list, people.top_liking_gender, people.likes_received_by_young, people.like_details,
    people.users_with_orders, shop.stock_flags, shop.log_prices, shop.first_products, shop.product_catalog_view,
    chess.wins_per_player, chess.game_seats, chess.game_lengths, chess.column_product, chess.fibonacci_column,
    checks.missing_required, checks.duplicate_emails, checks.catalog_prefix_duplicates, checks.orphan_references,
    checks.self_friend_requests, checks.domain_violations, checks.restrict_user_delete,
]


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


WINDOW_PARTITIONS = re.compile(r"^\(\d+\) Window\nInput \[\d+\]: .*\nArguments: \[.*\], \[(.*?)\], \[", re.M)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_only(spark, small_dir, capsys, job):
    plan = _plan(job(spark, small_dir), capsys)
    for word in FORBIDDEN:
        assert word not in plan, f"{job.__name__} plan contains {word}"
    windows = WINDOW_PARTITIONS.findall(plan)
    assert plan.count(") Window\n") == len(windows)
    assert all(spec.strip() for spec in windows), f"{job.__name__} has a window over the whole input"


def test_filters_reach_the_scan(spark, small_dir, capsys):
    plan = _plan(messaging.top_sender_to_user(spark, small_dir, user_id=1), capsys)
    assert "PushedFilters: [IsNotNull(to_user_id), EqualTo(to_user_id,1)]" in plan
    assert "ReadSchema: struct<id:bigint,from_user_id:bigint,to_user_id:bigint>" in plan


def test_counts_combine_before_the_shuffle(spark, small_dir, capsys):
    plan = _plan(people.top_liking_gender(spark, small_dir), capsys)
    assert "partial_count" in plan


def test_best_member_is_limited_before_the_shuffle(spark, small_dir, capsys):
    plan = _plan(messaging.top_sender_per_recipient(spark, small_dir), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_references_are_counted_before_the_join(spark, small_dir):
    """In the plan's text the aggregation's lines stand below those of the semi-join that reads it."""
    from relata.plans import checks

    plan = checks.restrict_user_delete(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Join LeftSemi") < plan.index("Aggregate [user_id")
