"""Property tests: parsing undoes encoding, and the gate is idempotent."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from obsflow.operators.fhir import messages_to_readings, to_messages, to_observations
from obsflow.rules import detect_anomalies

SCHEMA = "patient_id string, observation_id string, loinc_code string, metric_value int, event_time timestamp"
EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)

readings = st.lists(
    st.tuples(
        st.one_of(st.none(), st.text(min_size=1, max_size=12)),
        st.one_of(st.none(), st.text(max_size=12)),
        st.sampled_from(["8867-4", "59408-5"]),
        st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1), st.sampled_from([109, 110, 89, 90, 0, -1])),
        st.one_of(
            st.none(),
            st.integers(min_value=0, max_value=40 * 86400 * 10**6).map(lambda us: EPOCH + timedelta(microseconds=us)),
            st.integers(min_value=0, max_value=40 * 86400).map(lambda s: EPOCH + timedelta(seconds=s)),
        ),
    ),
    min_size=1,
    max_size=20,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=readings)
def test_parse_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    back = messages_to_readings(to_messages(to_observations(df)))
    assert sorted(back.collect(), key=repr) == sorted(df.drop("patient_id").collect(), key=repr)


@SETTINGS
@given(rows=readings)
def test_gate_is_idempotent(spark, rows):
    once = detect_anomalies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(detect_anomalies(once).collect(), key=repr) == sorted(once.collect(), key=repr)
