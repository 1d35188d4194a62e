"""Invitation graph jobs against plain-Python walks over the same rows."""

from tests.fixtures import user_rows
from usagelens.operators import graph
from usagelens.sources import RawTables


def brute_roots(users):
    latest = {}
    for r in users:
        seq = int(r["_SDC_SEQUENCE"])
        if r["ID"] not in latest or seq > latest[r["ID"]][0]:
            latest[r["ID"]] = (seq, r["INVITED_BY"])
    inviter = {k: v[1] for k, v in latest.items()}
    out = {}
    for u in inviter:
        seen, cur, steps = {u}, u, 0
        while inviter[cur] is not None and inviter[cur] in inviter:
            cur = inviter[cur]
            steps += 1
            if cur in seen:
                cur, steps = None, None
                break
            seen.add(cur)
        out[u] = (cur, steps)
    return out


def brute_components(users):
    ids = {r["ID"] for r in users}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in users:
        v = r["INVITED_BY"]
        if v is not None and v in ids and v != r["ID"]:
            a, b = find(r["ID"]), find(v)
            parent[max(a, b)] = min(a, b)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in members.values() for i in m}


def _made_up_users(spark):
    # chain 1 <- 2 <- 3 <- 4 <- 5, a cycle 6 <-> 7 with 8 hanging off it,
    # a self-invite 9, an unknown inviter for 10, and a newer version of 11
    # that changes its inviter from 1 to 5
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 7), (7, 6), (8, 7), (9, 9), (10, 999)]
    users = [(i, "ready", "01/01/2024 00:00:00", 1, False, inv) for i, inv in rows]
    users += [(11, "ready", "01/01/2024 00:00:00", 1, False, 1, "a@x", "u11", "5"),
              (11, "ready", "01/01/2024 00:00:00", 1, False, 5, "a@x", "u11", "10")]
    return user_rows(spark, users)


def test_chain_roots_on_made_up_graph(spark):
    users = _made_up_users(spark)
    got = {r["user_id"]: (r["root_user_id"], r["depth"]) for r in graph.invite_chain_roots(users, 2).collect()}
    assert got == brute_roots([r.asDict() for r in users.collect()])
    assert got[5] == (1, 4) and got[11] == (1, 5) and got[6] == (None, None) and got[9] == (None, None)
    assert got[10] == (10, 0)


def test_components_on_made_up_graph(spark):
    users = _made_up_users(spark)
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in graph.invite_tree_sizes(users, 2).collect()}
    assert got == brute_components([r.asDict() for r in users.collect()])


def test_graph_jobs_match_brute_force_on_odd_rows(spark, odd_dir):
    users = RawTables(spark, odd_dir).users()
    rows = [r.asDict() for r in users.select("ID", "INVITED_BY", "_SDC_SEQUENCE").collect()]
    roots = {r["user_id"]: (r["root_user_id"], r["depth"]) for r in graph.invite_chain_roots(users).collect()}
    assert roots == brute_roots(rows)
    comps = {r["user_id"]: (r["component_id"], r["component_size"]) for r in graph.invite_tree_sizes(users).collect()}
    assert comps == brute_components(rows)


def test_a_long_chain_is_one_network(spark):
    # made-up users: 1 is invited by 70, and every other user by the one after the first
    users = [(i, "ready", "01/01/2024 00:00:00", 1, False, inv) for i, inv in [(1, 70), *((i, i - 1) for i in range(3, 71))]]
    users.append((2, "ready", "01/01/2024 00:00:00", 1, False, None))
    got = {(r["component_id"], r["component_size"]) for r in graph.invite_tree_sizes(user_rows(spark, users)).collect()}
    assert got == {(1, 70)}
