import os

import pytest

from gatehouse.operators import access as A
from gatehouse.operators import reports as Rep
from gatehouse.plans import reports as P
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (P.authorize_requests, A.AUTHORIZE_REQUESTS_SQL),
    (P.authenticate_requests, A.AUTHENTICATE_REQUESTS_SQL),
    (P.validate_tokens_as_of, A.VALIDATE_TOKENS_AS_OF_SQL),
    (P.check_permissions, A.CHECK_PERMISSIONS_SQL),
    (P.user_details, Rep.USER_DETAILS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_access_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    assert_matches(job(spark, path), path, sql)
