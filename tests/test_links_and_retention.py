"""Linked accounts against a plain search, and the purge of inactive users after a stop half-way."""

import random

import pytest

from logloom import jobs
from logloom.operators.linking import smallest_linked
from logloom.plans.daily_job import ActivityWarehouse, fresh_warehouse
from logloom.session import fresh_dir
from logloom.sources.tables import read_table


def plain_roots(pairs):
    """The smallest item of each item's group."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


def test_groups_of_chains_stars_and_single_items(spark):
    rng = random.Random(7)
    chain = [f"c{i:03d}" for i in range(200)]
    rng.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [("hub", f"s{i}") for i in range(300)] + [("self", "self")]
    pairs += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(120)] + [("é", "z"), ("z", "é")]
    found = smallest_linked(spark.createDataFrame(pairs, "item string, other string")).collect()
    assert len(found) == len({r.item for r in found})
    assert {r.item: r.root for r in found} == {x: r for x, r in plain_roots(pairs).items() if x != r}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_linked_users(spark, request, folder):
    base = request.getfixturevalue(folder)
    fields = [r.value.split(",") for r in read_table(spark, base, "weblog_lines").collect() if r.value]
    pairs = [(("user", f[1]), ("zip", f[0])) for f in fields if len(f) > 1 and not {f[0], f[1]} & {"", "\\N"}]
    roots = plain_roots(pairs)
    users = {x[1]: root[1] for x, root in roots.items() if x[0] == "user"}
    sizes = {}
    for group in users.values():
        sizes[group] = sizes.get(group, 0) + 1
    got = sorted(map(tuple, jobs.linked_users(spark, base).collect()))
    assert got == sorted((uid, group, sizes[group]) for uid, group in users.items())


def test_purge_completes_after_a_stop(spark, monkeypatch):
    rows = [("2025-03-01", "ip,gone,t,u"), ("2025-03-01", "ip,\\N,t,u"), ("2025-03-02", "ip,gone,t,u"), ("2025-03-03", "ip,edge,t,u")]
    rows += [("2025-03-01", "ip,back,t,u"), ("2025-03-17", "ip,back,t,u")]
    wh = fresh_warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.backfill(spark.createDataFrame(rows, "day string, value string"))
    delete = ActivityWarehouse._delete

    def stops_at_active(self, table, *rest):
        if table == self.active:
            raise RuntimeError("made up for the test")
        return delete(self, table, *rest)

    monkeypatch.setattr(ActivityWarehouse, "_delete", stops_at_active)
    with pytest.raises(RuntimeError, match="made up"):
        wh.purge_inactive()
    monkeypatch.undo()
    counts = lambda: {r.table_name: (r.removed, r.kept) for r in wh.purge_inactive().collect()}
    assert counts() == {"history": (0, 2), "new_day": (0, 3), "active_day": (2, 4), "web_log": (2, 4)}
    for table in (wh.log_rows(), wh.active_rows(), wh.new_rows(), wh.history_rows()):
        assert "gone" not in {r.uid for r in table.collect()}
    assert all(removed == 0 for removed, _ in counts().values())
