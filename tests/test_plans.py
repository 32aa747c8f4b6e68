"""Physical plans keep the properties the operators rely on at scale."""

from gatehouse.plans import reports as P
from gatehouse.sources.tables import load_tables


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_the_failed_login_cutoff_reaches_the_scan(spark, sf_dir):
    text = plan(P.failed_logins_daily(spark, sf_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert any("GreaterThanOrEqual(logged_at," in line and "success" in line for line in pushed)


def test_authorization_reads_no_request_body(spark, sf_dir):
    text = plan(P.authorize_requests(spark, sf_dir))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "request_id" in line]
    assert schemas and all("body" not in line for line in schemas)


def test_requests_are_routed_before_the_log_is_shuffled(spark, sf_dir):
    from gatehouse.plans import changes

    text = plan(changes.hash_passwords(spark, sf_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert any("EqualTo(method,POST)" in line and "StringStartsWith(path,/api/auth/register)" in line for line in pushed)


def test_history_needs_one_shuffle(spark, sf_dir):
    tree = plan(P.recent_logins_per_user(spark, sf_dir)).split("\n\n")[0]
    assert tree.count("Exchange") == 1


def test_history_is_limited_per_account_before_the_shuffle(spark, sf_dir):
    text = plan(P.recent_logins_per_user(spark, sf_dir))
    assert "WindowGroupLimit" in text


def test_open_session_reports_push_their_filters(spark, sf_dir):
    from gatehouse.plans import activity

    text = plan(activity.live_sessions_per_user(spark, sf_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert any("GreaterThan(expires_at," in line for line in pushed)


def test_the_permission_grid_broadcasts_the_catalog(spark, sf_dir):
    text = plan(P.check_permissions(spark, sf_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastExchange" in text


def test_repeated_rows_meet_before_they_are_sorted(spark, sf_dir):
    """A scan task passes its rows on; sorting them there would need memory for the task's whole part of the file."""
    tree = plan(load_tables(spark, sf_dir).login_journal).split("\n\n")[0]
    assert "Aggregate" in tree
    below = tree[tree.rindex("Exchange"):]
    assert "Sort" not in below and "Aggregate" not in below
