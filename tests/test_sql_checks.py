"""Each job compared with an independent SQL statement over the same tables."""

import os

import pytest

from tavola.plans import calendar, persons, quality, sessions
from tests.compare import assert_same

CASES = [
    (persons.conform_persons_job, persons.CONFORM_PERSONS_SQL),
    (persons.check_person_rows_job, persons.CHECK_PERSON_ROWS_SQL),
    (persons.employee_directory_job, persons.EMPLOYEE_DIRECTORY_SQL),
    (persons.customer_directory_job, persons.CUSTOMER_DIRECTORY_SQL),
    (quality.check_unique_keys_job, quality.CHECK_UNIQUE_KEYS_SQL),
    (quality.check_references_job, quality.CHECK_REFERENCES_SQL),
    (calendar.date_dimension_job, calendar.DATE_DIMENSION_SQL),
    (calendar.time_dimension_job, calendar.TIME_DIMENSION_SQL),
    (calendar.special_members_job, calendar.SPECIAL_MEMBERS_SQL),
    (sessions.load_pos_snapshots_job, sessions.LOAD_POS_SNAPSHOTS_SQL),
    (sessions.close_sessions_job, sessions.CLOSE_SESSIONS_SQL),
    (sessions.register_sessions_job, sessions.REGISTER_SESSIONS_SQL),
    (sessions.flatten_order_lines_job, sessions.FLATTEN_ORDER_LINES_SQL),
    (sessions.catch_up_sessions_job, sessions.CATCH_UP_SESSIONS_SQL),
    (sessions.only_new_lines_job, sessions.ONLY_NEW_LINES_SQL),
    (sessions.track_session_states_job, sessions.TRACK_SESSION_STATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)
