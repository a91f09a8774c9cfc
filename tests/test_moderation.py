import tempfile

import pytest

from oracle import assert_same, duck
from pricewise.plans import moderation as P
from pricewise.sources.store import TableStore
from pricewise.sources.tables import Tables
from test_mutations import CATALOGUE


def replay(tables_dir):
    """Apply every action one by one: final entries, counts of applied and missed actions, and moves between markets."""
    con = duck(tables_dir)
    entries = {r[0]: list(r[1:]) for r in con.execute(
        "SELECT e.id, e.status, e.price, c.name, m.name, m.district, m.state, m.id IS NOT NULL FROM price_entries e "
        "LEFT JOIN commodities c ON e.item_id = c.id LEFT JOIN markets m ON e.location_id = m.id").fetchall()}
    before, gone, out = set(entries), set(), {}
    for _, eid, action, status, price, item, market, _ in con.execute(
            "SELECT DISTINCT action_id, entry_id, action, status, price, item_name, location_name, ts FROM admin_actions "
            "WHERE action IN ('set_status', 'update', 'delete') ORDER BY ts, action_id").fetchall():
        counts = out.setdefault(eid, [0, 0])
        if eid not in entries:
            counts[1] += 1
            continue
        counts[0] += 1
        if action == "delete":
            del entries[eid]
            gone.add(eid)
        elif action == "set_status":
            entries[eid][0] = status
        else:
            item, market = (item or "").strip(), (market or "").strip()
            entries[eid][1] = entries[eid][1] if price is None else price
            entries[eid][2] = CATALOGUE.get(item.lower(), item) or entries[eid][2]
            entries[eid][3] = market or entries[eid][3]
    return {eid: (eid in before, eid in gone, *counts, *(entries[eid][:6] if eid in entries else [None] * 6)) for eid, counts in out.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_moderation_equals_a_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want = {k: str(v) for k, v in replay(tables_dir).items()}
    got = {r.entry_id: str(tuple(r)[1:]) for r in P.apply_moderation(spark, tables_dir).collect()}
    assert got.keys() == want.keys() and [(k, got[k], want[k]) for k in want if got[k] != want[k]] == []


def test_moderation_is_written(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf0001)
    report = P.apply_moderation(spark, sf0001, store).collect()
    entries = {r.id: r for r in store.read("price_entries").collect()}
    items, markets = ({r.id: tuple(r) for r in store.read(name).collect()} for name in ("commodities", "markets"))
    assert len(entries) == Tables(spark, sf0001).price_entries.count() - sum(r.deleted for r in report)
    for r in report:
        assert (r.entry_id in entries) == (r.found and not r.deleted)
        if r.entry_id in entries:
            e = entries[r.entry_id]
            assert (e.status, items[e.item_id][1], *markets[e.location_id][1:]) == (r.status, r.item_name, r.market, r.district, r.state)
    assert store.read("moderation_rejects").count() == sum(r.missed for r in report) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_moves_between_markets_equal_a_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duck(tables_dir)
    stored = {}
    for i, *place in con.execute("SELECT id, name, district, state FROM markets ORDER BY id DESC").fetchall():
        stored[tuple(place)] = i
    at = {r[0]: r[1:] for r in con.execute("SELECT e.id, m.district, m.state FROM price_entries e JOIN markets m ON e.location_id = m.id").fetchall()}
    want, made = {}, set()
    for action, eid, name, _ in con.execute("SELECT DISTINCT action_id, entry_id, location_name, ts FROM admin_actions "
                                            "WHERE action = 'update' ORDER BY ts, action_id").fetchall():
        if eid in at and name is not None and name.strip():
            place = (name.strip(), *at[eid])
            want[action] = (eid, *place, place not in stored and place not in made)
            made |= {place} - stored.keys()
    rows = P.update_entries_markets(spark, tables_dir).collect()
    assert {r.action_id: (r.entry_id, r.market, r.district, r.state, r.created) for r in rows} == want and len(rows) == len(want)
    new = {}
    for r in rows:
        place = (r.market, r.district, r.state)
        assert stored.get(place, r.location_id) == r.location_id == new.setdefault(place, r.location_id)
    assert len(set(new.values())) == len(new)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_learned_thresholds_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(P.calibrate_flagging(spark, tables_dir), P.LEARNED_THRESHOLDS_SQL, tables_dir)
