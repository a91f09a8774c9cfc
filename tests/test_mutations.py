import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from pricewise.operators import places as PL
from pricewise.plans import mutations as P
from pricewise.sources.store import TableStore
from pricewise.sources.tables import Tables

CASES = [
    (P.apply_votes, P.VOTE_TOTALS_SQL),
    (P.delete_entries, P.DELETED_IDS_SQL),
    (P.set_status, P.LATEST_STATUS_SQL),
    (P.register_users, P.ACCEPTED_SIGNUPS_SQL),
    (P.district_stewards, P.DISTRICT_STEWARDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mutation_reports_match_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


# names as users write them (spaces and case aside) and as the catalogue has them
CATALOGUE = {
    "lentils": "Lentils (General)", "rice": "Rice (General)", "wheat": "Wheat (General)", "sugar": "Sugar (General)",
    "milk": "Milk (General)", "potatoes": "Potatoes (General)", "onions": "Onions (General)",
    "tomatoes": "Tomatoes (General)", "tea": "Tea (General)", "salt": "Salt (General)", "chickpeas": "Chickpeas (General)",
}


def replay_submissions(tables_dir):
    """Sequential replay: judge submissions one by one in (ts, submission_id) order."""
    con = duck(tables_dir)
    hist = {}
    for name, price in con.execute(
            "SELECT c.name, e.price FROM price_entries e JOIN commodities c ON e.item_id = c.id "
            "WHERE e.status = 'APPROVED' AND e.price IS NOT NULL AND isfinite(e.price)").fetchall():
        hist.setdefault(name, []).append(price)
    subs = con.execute("SELECT DISTINCT submission_id, item_name, price, ts FROM submissions "
                       "ORDER BY ts, submission_id").fetchall()
    out = {}
    for sid, raw, price, ts in subs:
        item = CATALOGUE.get(raw.strip().lower(), raw.strip())
        h = hist.setdefault(item, [])
        n = len(h)
        mu = sum(h) / n if n else None
        sd = math.sqrt(sum((x - mu) ** 2 for x in h) / n) if n else None
        finite = price is not None and math.isfinite(price)
        flagged = not finite
        if finite and n >= 2:
            if sd > 1e-12 * max(1.0, abs(mu)):
                flagged = abs(price - mu) / sd > 3
            else:
                flagged = abs(price - mu) > 0.5 * mu
        out[sid] = ("FLAGGED" if flagged else "APPROVED", n, mu, sd, item)
        if not flagged:
            h.append(price)
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_submit_prices_equals_sequential_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.submission_id: r for r in P.submit_prices(spark, tables_dir).collect()}
    want = replay_submissions(tables_dir)
    assert set(got) == set(want)
    bad = []
    for sid, (status, n, mu, sd, item) in want.items():
        r = got[sid]
        ok = r.status == status and r.prior_n == n and r.item_name == item
        if n:
            ok = ok and math.isclose(r.prior_mean, mu, rel_tol=1e-9) and math.isclose(r.prior_std, sd, rel_tol=1e-6,
                                                                                     abs_tol=1e-9)
        if not ok:
            bad.append((sid, r, status, n, mu, sd))
    assert not bad, bad[:5]


def test_store_writes_votes_and_submissions(spark, sf0001):
    root = tempfile.mkdtemp(prefix="pricewise-store-")
    store = TableStore(spark, root, seed_dir=sf0001)
    before = Tables(spark, sf0001)
    report = P.apply_votes(spark, sf0001, store).collect()
    entries = {r.id: r.votes for r in store.read("price_entries").collect()}
    assert len(entries) == before.price_entries.count()
    for r in report:
        assert entries[r.entry_id] == r.new_votes
    n_before = store.read("price_entries").count()
    sub_report = P.submit_prices(spark, sf0001, store)
    n_subs = sub_report.count()
    after = store.read("price_entries")
    assert after.count() == n_before + n_subs
    assert after.select("id").distinct().count() == after.count()
    approved = sub_report.filter(F.col("status") == "APPROVED").count()
    assert approved > 0
    # forecasts of approved keys are gone
    assert store.read("forecasts").count() <= before.forecasts.count()


def replay_places(tables_dir):
    """Resolve the market of each submission one by one: (created?, name, district, state, id or number of the creation)."""
    con = duck(tables_dir)
    markets = [(*row, False) for row in con.execute("SELECT name, district, state, id FROM markets ORDER BY id").fetchall()]
    out = {}
    for sid, *given in con.execute("SELECT DISTINCT submission_id, location_name, district, state, ts FROM submissions "
                                   "ORDER BY ts, submission_id").fetchall():
        name, district, state = given[:3]
        fits = (m for m in markets if m[0] == name and (not district or m[1] == district) and (not state or m[2] == state))
        found = next(fits, None)
        if found is None:
            found = (name, district, state, len(markets), True)
            markets.append(found)
        out[sid] = found
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_submitted_entries_and_their_markets_equal_a_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=tables_dir)
    old = Tables(spark, tables_dir)
    rows = P.submit_prices_entries(spark, tables_dir, store).collect()
    places, verdicts = replay_places(tables_dir), replay_submissions(tables_dir)
    assert len(rows) == len(places) and {r.submission_id for r in rows} == set(places)
    created = {}
    for r in rows:
        name, district, state, number, new = places[r.submission_id]
        assert (r.market, r.district, r.state) == (name, district, state), r
        assert (created.setdefault(number, r.location_id) if new else number) == r.location_id
        assert (r.status, r.item_name) == (verdicts[r.submission_id][0], verdicts[r.submission_id][4])
    top = max(m.id for m in old.markets.collect())
    assert len(created) == len(set(created.values())) and all(i > top for i in created.values())
    given = {r.submission_id: r.distance_miles for r in old.submissions.collect()}
    assert all(r.distance_miles == (math.floor(abs(d) + 0.5) * (1 if d > 0 else -1) if (d := given[r.submission_id]) else 0) for r in rows)
    # stored as reported, with the names that the report gives
    stored = {e.id: e for e in store.read("price_entries").collect()}
    items, markets = ({m.id: m for m in store.read(name).collect()} for name in ("commodities", "markets"))
    assert len(stored) == old.price_entries.count() + len(rows) and len(markets) == old.markets.count() + len(created)
    for r in rows:
        e = stored[r.id]
        assert (e.item_id, e.location_id, e.status, e.votes) == (r.item_id, r.location_id, r.status, 0)
        assert items[e.item_id].name == r.item_name and tuple(markets[e.location_id])[1:] == (r.market, r.district, r.state)


def test_places_without_district_or_state(spark):
    markets = spark.createDataFrame([(5, "A", "d", "s"), (3, "A", "e", "s"), (4, "A", None, "t")], "id long, name string, district string, state string")
    # made-up submissions: place, then the expected market or the row that creates it
    cases = [("A", "d", "s", 5), ("A", None, "s", 3), ("A", "", None, 3), ("A", "d", "", 5), ("A", None, "t", 4), ("A", "f", "", "new"),
             ("A", "f", "u", "new"), ("A", "f", None, "row 5"), ("B", None, "s", "new"), ("B", "x", "s", "new"), ("B", "x", None, "row 9"),
             ("B", "", "", "row 8"), ("B", None, "s", "row 8"), ("C", "x", "s", "new"), ("C", None, None, "row 13"), ("C", "x", "", "row 13")]
    uses = spark.createDataFrame([(*c[:3], i) for i, c in enumerate(cases)], "market string, district string, state string, used int")
    matched, created = PL.match_submitted(uses, markets)
    at = {(r.market, r.district, r.state): r["at"] for r in matched.collect()}
    assert len(at) == len({c[:3] for c in cases}) and created.count() == sum(c[3] == "new" for c in cases)
    for market, district, state, want in cases:
        found = at[market, district, state]
        if isinstance(want, int):
            assert found.location_id == want
        else:
            maker = (market, district, state) if want == "new" else cases[int(want[4:])][:3]
            assert found.location_id > 5 and (found.market, found.district, found.state) == maker


def replay_updates(tables_dir):
    """Apply edit actions one by one per entry in (ts, action_id) order."""
    con = duck(tables_dir)
    entries = {r[0]: list(r[1:]) for r in con.execute(
        "SELECT e.id, e.price, c.name, m.name, m.district, m.state FROM price_entries e "
        "LEFT JOIN commodities c ON e.item_id = c.id LEFT JOIN markets m ON e.location_id = m.id").fetchall()}
    acts = con.execute("SELECT DISTINCT action_id, entry_id, price, item_name, location_name, ts FROM admin_actions "
                       "WHERE action = 'update' ORDER BY ts, action_id").fetchall()
    touched = {}
    for _, eid, price, item, loc, _ in acts:
        if eid not in entries:
            continue
        state = touched.setdefault(eid, list(entries[eid]))
        if price is not None:
            state[0] = price
        if item is not None and item.strip():
            state[1] = CATALOGUE.get(item.strip().lower(), item.strip())
        if loc is not None and loc.strip():
            state[2] = loc.strip()
    return touched


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_update_entries_equals_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.entry_id: [r.price, r.item_name, r.market, r.district, r.state]
           for r in P.update_entries(spark, tables_dir).collect()}
    want = replay_updates(tables_dir)
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert (g[0] == w[0] or (g[0] != g[0] and w[0] != w[0])) and g[1:] == w[1:], (k, g, w)


def test_update_entries_writes_new_markets_and_items(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pricewise-store-"), seed_dir=sf0001)
    report = P.update_entries(spark, sf0001, store).collect()
    entries = store.read("price_entries")
    comm = {r.id: r.name for r in store.read("commodities").collect()}
    mk = {r.id: (r.name, r.district, r.state) for r in store.read("markets").collect()}
    stored = {r.id: r for r in entries.collect()}
    for r in report:
        e = stored[r.entry_id]
        assert comm[e.item_id] == r.item_name
        assert mk[e.location_id] == (r.market, r.district, r.state)
    assert entries.count() == Tables(spark, sf0001).price_entries.count()
