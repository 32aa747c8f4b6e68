import os

import pytest

from gatehouse.operators import access as A
from gatehouse.operators import activity as Act
from gatehouse.plans import activity as P
from tests.conftest import data_root
from tests.oracle import assert_matches, duck_rows, spark_rows

CASES = [
    (P.permission_matrix, Act.PERMISSION_MATRIX_SQL),
    (P.inactive_users_with_grants, Act.INACTIVE_USERS_WITH_GRANTS_SQL),
    (P.live_sessions_per_user, Act.LIVE_SESSIONS_PER_USER_SQL),
    (P.sessions_of_inactive_owners, Act.SESSIONS_OF_INACTIVE_OWNERS_SQL),
    (P.failed_logins_per_address, Act.FAILED_LOGINS_PER_ADDRESS_SQL),
    (P.unknown_address_attempts, Act.UNKNOWN_ADDRESS_ATTEMPTS_SQL),
    (P.login_outcomes_daily, Act.LOGIN_OUTCOMES_DAILY_SQL),
    (P.request_outcomes_daily, A.REQUEST_OUTCOMES_DAILY_SQL),
    (P.users_without_roles, Act.USERS_WITHOUT_ROLES_SQL),
    (P.session_lifetime_anomalies, Act.SESSION_LIFETIME_ANOMALIES_SQL),
    (P.shared_emails_case_insensitive, Act.SHARED_EMAILS_CASE_INSENSITIVE_SQL),
    (P.permission_holders, Act.PERMISSION_HOLDERS_SQL),
    (P.legacy_hash_accounts, Act.LEGACY_HASH_ACCOUNTS_SQL),
    (P.account_login_summary, Act.ACCOUNT_LOGIN_SUMMARY_SQL),
    (P.accounts_never_logged_in, Act.ACCOUNTS_NEVER_LOGGED_IN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_activity_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    assert_matches(job(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_addresses_within_error(spark, folder):
    path = os.path.join(data_root(), folder)
    got = dict(spark_rows(P.approx_distinct_addresses_daily(spark, path)))
    exact = dict(duck_rows(path, "SELECT CAST(logged_at AS DATE), count(DISTINCT attempted_email) FROM login_journal GROUP BY 1"))
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_top_failed_addresses_within_error(spark, folder):
    path = os.path.join(data_root(), folder)
    got = spark_rows(P.approx_top_failed_addresses(spark, path))
    exact = dict(duck_rows(path, "SELECT attempted_email, count(*) FROM (SELECT DISTINCT * FROM login_journal) WHERE success = false GROUP BY 1"))
    total = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for email, n in got:
        assert abs(n - exact[email]) <= 0.001 * total
    cutoff = sorted(exact.values(), reverse=True)[len(got) - 1]
    listed = {e for e, _ in got}
    for email, n in exact.items():
        if n > cutoff + 0.002 * total:
            assert email in listed
    for email in listed:
        assert exact[email] >= cutoff - 0.002 * total
