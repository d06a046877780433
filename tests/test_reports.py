"""Each batch report equals its reference SQL, on regular and on odd tables."""

import itertools
import re
from collections import Counter

import pytest

from cartlens.operators import (
    activity,
    catalog,
    cohorts,
    list_hits,
    personal,
    quality,
    registration,
    shifts,
    similar_names,
    topic_reports,
    trending,
)
from cartlens.plans import maintenance, reports, streams
from tests.compare import assert_same, duck_connection

MOST_ACTIVE_SQL = """
SELECT lower(rtrim(email)) AS email FROM tracking_log WHERE email IS NOT NULL
GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"""

CASES = {
    "open_cart_products": (reports.open_cart_products, personal.OPEN_CART_PRODUCTS_SQL),
    "open_cart_value": (reports.open_cart_value, personal.OPEN_CART_VALUE_SQL),
    "recent_products": (reports.recent_products, personal.recent_products_sql(MOST_ACTIVE_SQL)),
    "login_lookup": (reports.login_lookup, registration.LOGIN_LOOKUP_SQL),
    "rejected_events": (reports.rejected_events, registration.REJECTED_EVENTS_SQL),
    "unregistered_email_report": (reports.unregistered_email_report, registration.UNREGISTERED_EMAIL_REPORT_SQL),
    "inactive_users": (reports.inactive_users, registration.INACTIVE_USERS_SQL),
    "user_activity_summary": (reports.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
    "product_activity_summary": (reports.product_activity_summary, activity.PRODUCT_ACTIVITY_SUMMARY_SQL),
    "daily_product_counts": (reports.daily_product_counts, activity.DAILY_PRODUCT_COUNTS_SQL),
    "untracked_products": (reports.untracked_products, activity.UNTRACKED_PRODUCTS_SQL),
    "unknown_product_report": (reports.unknown_product_report, activity.UNKNOWN_PRODUCT_REPORT_SQL),
    "repeated_event_report": (reports.repeated_event_report, activity.REPEATED_EVENT_REPORT_SQL),
    "email_spelling_variants": (reports.email_spelling_variants, activity.EMAIL_SPELLING_VARIANTS_SQL),
    "topic_offset_audit": (reports.topic_offset_audit, topic_reports.TOPIC_OFFSET_AUDIT_SQL),
    "json_key_report": (reports.json_key_report, topic_reports.JSON_KEY_REPORT_SQL),
    "malformed_message_summary": (reports.malformed_message_summary, topic_reports.MALFORMED_MESSAGE_SUMMARY_SQL),
    "late_event_report": (reports.late_event_report, topic_reports.LATE_EVENT_REPORT_SQL),
    "product_cart_outcomes": (reports.product_cart_outcomes, topic_reports.PRODUCT_CART_OUTCOMES_SQL),
    "catalog_constraint_report": (reports.catalog_constraint_report, quality.CATALOG_CONSTRAINT_REPORT_SQL),
    "user_constraint_report": (reports.user_constraint_report, quality.USER_CONSTRAINT_REPORT_SQL),
    "log_constraint_report": (reports.log_constraint_report, quality.LOG_CONSTRAINT_REPORT_SQL),
    "trending_uptake": (reports.trending_uptake, trending.TRENDING_UPTAKE_SQL),
    "recent_list_hits": (reports.recent_list_hits, list_hits.RECENT_LIST_HITS_SQL),
    "topic_replay": (maintenance.topic_replay, maintenance.TOPIC_REPLAY_SQL),
    "storefront_refresh": (streams.storefront_refresh, streams.STOREFRONT_REFRESH_SQL),
    "retention_cohorts": (reports.retention_cohorts, cohorts.RETENTION_COHORTS_SQL),
    "demand_shifts": (reports.demand_shifts, shifts.DEMAND_SHIFTS_SQL),
    "catalog_history": (reports.catalog_history, catalog.CATALOG_HISTORY_SQL),
    "catalog_page": (reports.catalog_page, catalog.CATALOG_PAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference(spark, mid_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, mid_dir), duck_connection(mid_dir), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck_connection(odd_dir), sql)


def one_slip(a, b):
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    shorter, longer = sorted((a, b), key=len)
    drops = {longer[:i] + longer[i + 1:] for i in range(len(longer))}
    return b in swaps or shorter in drops or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def test_similar_names_equal_all_pairs(spark):
    words = ["".join(w) for n in range(5) for w in itertools.product("abé", repeat=n)]
    names = [*words, " A  b", "a b ", "AB", "bbbb bbbb", "bbbbbbbb", "🙂a", "a🙂"]
    products = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "product_id long, name string")
    counts = Counter(re.sub(" +", " ", n.lower()).strip() for n in names)
    wanted = {(a, b, counts[a], counts[b]) for a, b in itertools.combinations(sorted(counts), 2) if one_slip(a, b)}
    wanted |= {(a, a, n, n) for a, n in counts.items() if n > 1}
    got = [tuple(r) for r in similar_names.similar_product_names(products).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted
