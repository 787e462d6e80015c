from flowtally.operators.flows import find_most_active_agent, flow_legs, high_water_mark
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import responses_after
from tests.support import assert_rows_equal, get_query_plan
from tests.worked_ledger import START


def test_legs_exclude_change_and_count_each_output(worked):
    ledger = worked.ledger().with_responses(
        responses_after(worked.table("responses"), up_to=1)
    )
    inflows = [("in", "A", None, 1_000_000_000), ("in", "A", None, 500_000_000)]
    outflows = [("out", "B", "tok", 300), ("out", "u1", "tok", 100)]
    for direction, expected in (
        ("in", inflows),
        ("out", outflows),
        (None, inflows + outflows),
    ):
        legs = flow_legs(ledger, direction)
        assert_rows_equal(
            legs.select("direction", "payee", "asset", "amount"), expected
        )


def test_cursor_helpers(worked):
    responses = worked.table("responses")
    assert_rows_equal(
        responses_after(responses, 4, up_to=6).select("aa_response_id"), [(5,), (6,)]
    )
    assert high_water_mark(responses, "aa_response_id") == 7
    assert high_water_mark(responses_after(responses, 7), "aa_response_id") == 0
    assert find_most_active_agent(responses) == "A"


def test_small_batch_scans_outputs_once_without_shuffle(worked):
    plan = get_query_plan(flow_legs(worked.ledger()))
    assert plan.count("outputs.parquet") == 1
    assert "hashpartitioning" not in plan


def test_large_ledger_is_not_broadcast(worked, large_cluster_plans):
    assert "Broadcast" not in get_query_plan(flow_legs(worked.ledger()))


def test_ledger_bucketed_by_unit_avoids_shuffle(
    spark, worked, tmp_path, large_cluster_plans
):
    for name in ("units", "outputs"):
        writer = (
            worked.table(name)
            .write.bucketBy(4, "unit")
            .option("path", str(tmp_path / name))
        )
        writer.saveAsTable(f"bucketed_{name}")
    locations = {name: f"table:bucketed_{name}" for name in ("units", "outputs")}
    legs = flow_legs(Inputs(spark, worked.root, locations).ledger())
    assert "hashpartitioning(unit#" not in get_query_plan(legs)
    assert_rows_equal(legs, flow_legs(worked.ledger()).collect())


def test_join_key_includes_payee_for_high_fanout_unit(make_inputs):
    agents = [f"agent{n}" for n in range(5000)]
    inputs = make_inputs(
        responses=[
            (n, "giver", agent, "drop", None, 0) for n, agent in enumerate(agents, 1)
        ],
        units=[("drop", START)],
        outputs=[("drop", agent, None, 1) for agent in agents],
    )
    legs = flow_legs(inputs.ledger())
    assert "Left keys [2]" in get_query_plan(legs)
    assert_rows_equal(legs.select("address", "payee"), zip(agents, agents))
