"""Board actions applied set-based, checked against a one-by-one fold."""

import datetime as dt
import random

from funnelstar.operators.board import apply_board_actions

LEAD_SCHEMA = ("id string, customerName string, customerEmail string, customerPhone string, projectType string, "
               "estimatedValue decimal(18,2), stage string, createdAt timestamp, updatedAt timestamp, rep_id string, "
               "leadSource_id string")
ACTION_SCHEMA = ("action_id string, action string, lead_id string, customerName string, projectType string, "
                 "estimatedValue decimal(18,2), rep_id string, leadSource_id string, requestedAt timestamp")
T0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
NEXT = {"new": "consult", "consult": "quote", "quote": "won"}


def _lead(i, stage):
    return (i, f"Customer {i}", None, None, "Garage", None, stage, T0, T0, "r1", "s1")


def _act(aid, action, lead, minutes):
    return (aid, action, lead, "New Customer" if action == "create" else None, None, None, None, None,
            T0 + dt.timedelta(minutes=minutes))


def _fold(leads, actions):
    state = {lid: stage for lid, stage in leads.items()}
    events = []
    for a in sorted({a[0]: a for a in actions}.values(), key=lambda a: (a[2], a[8], a[0])):
        aid, action, lead = a[0], a[1], a[2]
        if lead not in state:
            if action == "create":
                state[lead] = "new"
                events.append((aid, lead, "new"))
            continue
        if action == "lost":
            state[lead] = "lost"
            events.append((aid, lead, "lost"))
        elif action == "advance" and state[lead] in NEXT:
            state[lead] = NEXT[state[lead]]
            events.append((aid, lead, state[lead]))
    return state, events


def test_sequence_from_new_ends_lost(spark):
    leads = spark.createDataFrame([_lead("L1", "new")], LEAD_SCHEMA)
    acts = spark.createDataFrame([_act("a1", "advance", "L1", 1), _act("a2", "advance", "L1", 2),
                                  _act("a3", "lost", "L1", 3), _act("a4", "advance", "L1", 4)], ACTION_SCHEMA)
    out = apply_board_actions(leads, acts)
    assert [r.stage for r in out.leads.collect()] == ["lost"]
    assert sorted((r.action_id, r.stage) for r in out.events.collect()) == [("a1", "consult"), ("a2", "quote"), ("a3", "lost")]


def test_random_batches_match_the_fold(spark):
    rnd = random.Random(3)
    stages = ["new", "consult", "quote", "won", "lost"]
    leads = {f"L{i}": rnd.choice(stages) for i in range(15)}
    actions = []
    for k in range(200):
        lead = "L0" if k % 3 == 0 else f"L{rnd.randrange(20)}"  # L0 is a hot lead; L15..L19 start unknown
        action = rnd.choice(["create", "advance", "advance", "lost"])
        actions.append(_act(f"a{k:03d}", action, lead, rnd.randrange(60)))
    actions += actions[:5]  # client retries: whole rows repeated
    lead_df = spark.createDataFrame([_lead(i, s) for i, s in leads.items()], LEAD_SCHEMA)
    out = apply_board_actions(lead_df, spark.createDataFrame(actions, ACTION_SCHEMA))
    state, events = _fold(leads, actions)
    assert {r.id: r.stage for r in out.leads.collect()} == state
    assert sorted((r.action_id, r.lead_id, r.stage) for r in out.events.collect()) == sorted(events)


def test_rerun_of_a_batch_changes_nothing(spark):
    leads = spark.createDataFrame([_lead("L1", "new")], LEAD_SCHEMA)
    acts = spark.createDataFrame([_act("a0", "lost", "L9", 0), _act("a1", "advance", "L1", 1),
                                  _act("a2", "create", "L9", 2), _act("a3", "advance", "L9", 3)], ACTION_SCHEMA)
    first = apply_board_actions(leads, acts)
    after = spark.createDataFrame(first.leads.collect(), first.leads.schema)
    assert after.columns == leads.columns
    second = apply_board_actions(after, acts, first.processed)
    assert second.events.count() == 0
    assert sorted(second.leads.collect()) == sorted(after.collect())
    assert {r.id: r.stage for r in after.collect()} == {"L1": "consult", "L9": "consult"}


def test_keyset_pages_visit_every_lead_once(spark, small_tables):
    from funnelstar.operators.board import keyset_page
    from funnelstar.sources.tables import read_table

    leads = read_table(spark, small_tables, "app_leads")
    seen, cursor = [], None
    while True:
        page = keyset_page(leads, cursor, 25).collect()
        if not page:
            break
        seen += [r.id for r in page]
        cursor = (page[-1].createdAt, page[-1].id)
    assert len(seen) == len(set(seen)) == leads.count()


def test_admin_sees_all_and_fields_are_hidden(spark, small_tables):
    from funnelstar.operators.board import row_policy
    from funnelstar.sources.tables import read_table

    leads, reps = read_table(spark, small_tables, "app_leads"), read_table(spark, small_tables, "reps")
    caller = spark.createDataFrame([("nobody@example.invalid",)], "email string")
    admin = row_policy(leads, reps, caller, is_admin=True)
    assert admin.count() == leads.count() and "customerEmail" not in admin.columns
    assert row_policy(leads, reps, caller).count() == 0
