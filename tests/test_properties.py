"""Invariants of the summary over random tickets (made up by hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from switchboard.operators.summary import coarse_from_fine, legacy_summary, summarize_tickets
from switchboard.schemas import CLIENTS_SCHEMA, COARSE_BUCKETS, FINE_BUCKETS, TICKET_COLUMNS, TICKETS_SCHEMA, bucket_column

BASE = dt.datetime(2024, 1, 1)


@st.composite
def tickets(draw):
    rows = []
    for i in range(draw(st.integers(min_value=0, max_value=40))):
        start = BASE + dt.timedelta(seconds=draw(st.integers(min_value=0, max_value=3 * 3600)))
        values = {c: None for c in TICKET_COLUMNS}
        values.update(
            ticket_id=i,
            client_id=draw(st.sampled_from([1, 2, None, -1])),
            create_date=start,
            start_time=draw(st.sampled_from([start, None])),
            answer_time=draw(st.sampled_from(["2024-01-01 00:00:01", "0000-00-00 00:00:00", None])),
            end_time=draw(st.sampled_from([start + dt.timedelta(seconds=draw(st.integers(-5, 400))), None])),
            status=draw(st.sampled_from(["CLOSED", "RECORDING", "recording", None])),
            campaign_id=1,
            campaign_name=draw(st.sampled_from(["a", "b", None])),
            direction=draw(st.sampled_from(["IN", "OUT", None])),
            agent_id=draw(st.sampled_from(["7", "\\N", None])),
            agent_name=draw(st.sampled_from(["Ana", "N/A", None])),
            talk_time=draw(st.one_of(st.none(), st.integers(-3, 400))),
            is_answered=draw(st.sampled_from([0, 1, None])),
            marker_type="MANUAL",
            post_call_time=draw(st.one_of(st.none(), st.integers(0, 90))),
        )
        rows.append(tuple(values[c] for c in TICKET_COLUMNS))
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tickets())
def test_summary_invariants(spark, rows):
    df = spark.createDataFrame(rows, TICKETS_SCHEMA)
    clients = spark.createDataFrame([(1, "x"), (2, "y")], CLIENTS_SCHEMA)
    summary = summarize_tickets(df, clients)
    fine_cols = [bucket_column(b[0]) for b in FINE_BUCKETS]
    for r in summary.collect():
        assert r.total_answered + r.total_unanswered == r.total_calls
        assert sum(r[c] for c in fine_cols) <= r.total_unanswered
    kept = [x for x in rows if x[TICKET_COLUMNS.index("status")] not in (None, "RECORDING")]
    assert summary.agg(F.sum("total_calls")).first()[0] in (None, len(kept)) and (len(kept) == 0) == (summary.count() == 0)
    unanswered_timed = summary.agg(*[F.sum(c) for c in fine_cols]).first()
    derived = coarse_from_fine(summary).agg(*[F.sum(bucket_column(b[0])) for b in COARSE_BUCKETS]).first()
    direct = legacy_summary(df, clients).agg(*[F.sum(bucket_column(b[0])) for b in COARSE_BUCKETS]).first()
    assert tuple(derived) == tuple(direct)
    assert sum(v or 0 for v in unanswered_timed) == sum(v or 0 for v in direct)
