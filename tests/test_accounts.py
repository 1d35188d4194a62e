import datetime as dt

from tests.helpers import assert_frames_equal, spark_pdf
from usagelens.operators import accounts, staging
from usagelens.sources import RawTables

EARLY = dt.date(2024, 9, 15)


def test_salted_join_gives_the_same_mart(spark, odd_dir):
    t = RawTables(spark, odd_dir)
    args = (
        staging.stage_billing_accounts(t.billing_accounts()),
        staging.stage_users(t.users()),
        staging.stage_conversations(t.conversation()),
        EARLY,
    )
    plain = accounts.AccountMetrics(*args).mart()
    salted = accounts.AccountMetrics(*args, hot_key_min_rows=50).mart()
    assert_frames_equal(spark_pdf(salted), spark_pdf(plain), ["billing_account_id"])
