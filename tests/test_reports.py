import os

import pytest

from gatehouse.operators import reports as Rep
from gatehouse.plans import reports as P
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (P.effective_permissions, Rep.EFFECTIVE_PERMISSIONS_SQL),
    (P.user_profiles, Rep.USER_PROFILES_SQL),
    (P.users_per_role, Rep.USERS_PER_ROLE_SQL),
    (P.users_with_all_roles, Rep.USERS_WITH_ALL_ROLES_SQL),
    (P.failed_logins_daily, Rep.FAILED_LOGINS_DAILY_SQL),
    (P.recent_logins_per_user, Rep.RECENT_LOGINS_PER_USER_SQL),
    (P.lookup_accounts_by_email, Rep.LOOKUP_ACCOUNTS_BY_EMAIL_SQL),
    (P.page_users, Rep.PAGE_USERS_SQL),
    (P.page_info, Rep.PAGE_INFO_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    assert_matches(job(spark, path), path, sql)


def test_users_per_role_order(spark, sf_dir):
    rows = P.users_per_role(spark, sf_dir).collect()
    keys = [(-r.user_count, r.role_name) for r in rows]
    assert keys == sorted(keys)
    assert any(r.role_name == "guest" and r.user_count == 0 for r in rows)


def test_failed_logins_newest_first(spark, sf_dir):
    days = [r.day for r in P.failed_logins_daily(spark, sf_dir).collect()]
    assert days == sorted(days, reverse=True)


def test_recent_logins_plan_limits_before_shuffle(spark, sf_dir):
    plan = P.recent_logins_per_user(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
