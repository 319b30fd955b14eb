"""Suggestions for mistyped staff ids, on ids made up for the tests."""

import itertools

from civicflow.operators.staff import ids_within_one_edit


def one_edit(a, b):
    """Whether one missing, extra, wrong or exchanged character turns a into b."""
    changed = {a[:i] + a[i + 1:] for i in range(len(a))}
    for i, c in itertools.product(range(len(a) + 1), set(b)):
        changed |= {a[:i] + c + a[i:], a[:i] + c + a[i + 1:]}
    changed |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return a != b and b in changed


def test_every_id_within_one_edit_is_found(spark):
    ids = ["".join(p) for n in range(1, 5) for p in itertools.product("AB1", repeat=n)]
    typed, known = ids[::2] + ["JSMITH", "BCA"], ids[::3] + ["JSMIHT", "JSMITHE", "SMITHJ", "ABC"]
    got = ids_within_one_edit(
        spark.createDataFrame([(t.lower() + " ",) for t in typed] + [(None,), ("",), ("  ",), (typed[0],)], "typed_id string"),
        spark.createDataFrame([(k, "Name " + k) for k in known] + [(None, "No id"), (" ", "Blank")], "empid string, fullname string"),
    ).collect()
    assert sorted((r.id_key, r.empid) for r in got) == sorted((t, k) for t in set(typed) for k in known if one_edit(t, k))
    assert all(r.fullname == "Name " + r.empid for r in got)


def test_no_ids_give_no_suggestions(spark):
    none = spark.createDataFrame([], "typed_id string")
    staff = spark.createDataFrame([("ABC", "A")], "empid string, fullname string")
    assert ids_within_one_edit(none, staff).count() == 0
