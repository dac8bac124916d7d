"""Physical plan checks: no row-at-a-time Python, no unpartitioned window over events."""


import pytest
from clinicflow.operators import metrics as me
from clinicflow.operators.anchors import anchor_chain
from clinicflow.operators import users as us
from clinicflow.plans import batch as b
from clinicflow.sources.tables import read_table


def register_users(spark, folder):
    return us.register_users(read_table(spark, folder, "users"), read_table(spark, folder, "auth_requests"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _nodes(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.inputPlan()
    yield node
    for child in _children(node):
        yield from _nodes(child)


def _below(node):
    """First operator below ``node`` that is not a sort or an exchange."""
    for child in _children(node):
        name = child.nodeName()
        if name in ("Sort", "Exchange", "ShuffleExchange", "AQEShuffleRead") or "Exchange" in name:
            return _below(child)
        return name
    return ""


def _unpartitioned_window_inputs(df) -> list[str]:
    root = df._jdf.queryExecution().executedPlan()
    return [_below(n) for n in _nodes(root) if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]


def _windows(df) -> int:
    return sum(1 for n in _nodes(df._jdf.queryExecution().executedPlan()) if n.nodeName() == "Window")


def test_metrics_plan(spark, data_dir):
    msgs = read_table(spark, f"{data_dir}/sf0.001", "appointment_events")
    stats = me.event_stats(msgs)
    events = me.clocked_events(msgs, stats)
    for df in (events, anchor_chain(events), me.booking_metrics(msgs, stats)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        inputs = _unpartitioned_window_inputs(df)
        assert all(op.endswith("HashAggregate") for op in inputs), inputs
    assert _windows(events) > len(_unpartitioned_window_inputs(events)) > 0


def test_detector_sees_running_windows(spark, data_dir):
    df = b.running_total(spark, f"{data_dir}/sf0.001")
    inputs = _unpartitioned_window_inputs(df)
    assert inputs and _windows(df) > len(inputs)


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    plan = _plan(b.billing_totals(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<amount:decimal(10,2),status:string>" in plan
    plan = _plan(b.logs_relabel(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(container), Not(EqualTo(container,POD))]" in plan
    assert "BroadcastHashJoin" in plan


def test_audit_broadcasts_nothing_that_grows(spark, data_dir):
    assert "Broadcast" not in _plan(b.invoice_audit(spark, f"{data_dir}/sf0.001"))


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [b.filter_metric_type, b.latest_metrics, b.dashboard_live_merge, b.patient_intake, b.logs_select, b.stderr_by_app_hour])
def test_texts_are_parsed_once(spark, data_dir, job):
    assert _optimized(job(spark, f"{data_dir}/sf0.001")).count("from_json") == 1


def test_requests_never_meet_a_grouped_side(spark, data_dir):
    # Spark splits a hot key only where both sides of the join come straight from an exchange.
    folder = f"{data_dir}/sf0.001"
    users, requests = read_table(spark, folder, "users"), read_table(spark, folder, "auth_requests")
    for df in (b.pay_request_outcomes(spark, folder), us.lookup_users(users, requests), us.registration_refusals(users, requests), b.unknown_patient_bookings(spark, folder)):
        assert "Aggregate" not in _optimized(df)
