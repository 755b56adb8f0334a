"""Property test: identity clusters equal the connected components a union-find gives.

Each example is a made-up hire table drawn from a handful of names, times and
ids, so links chain across groups and components of many sizes appear.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from comparing import normalize
from hirelake.operators import identity
from hirelake.tables import HIRED_EMPLOYEES

NAMES = ["Ana", " ana ", "ANA", "Bo  Li", "bo li", "Ｃｙ", "cy", "", None, "Dee\tEm", "dee em"]
TIMES = [dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 3), None]

rows = st.tuples(st.one_of(st.none(), st.integers(1, 40)), st.sampled_from(NAMES),
                 st.sampled_from(TIMES), st.just(1), st.just(1))


def components(table):
    def key(name):
        return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).lower().strip())

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for i, name, t, _, _ in table:
        if i is None:
            continue
        parent.setdefault(i, i)
        if name is not None and t is not None and key(name):
            groups.setdefault((key(name), t), set()).add(i)
    for ids in groups.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    return [(i, min(ms), len(ms)) for ms in members.values() for i in ms]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(rows, min_size=1, max_size=120), st.sampled_from([3, 1_000_000]))
def test_clusters_match_union_find(spark, table, hot_rows):
    # hot_rows=3 forces every group and cluster above three members through the salted joins.
    df = spark.createDataFrame(table, HIRED_EMPLOYEES.schema)
    got = identity.connected_ids(df, hot_rows=hot_rows).collect()
    assert normalize(got) == normalize(components(table))
