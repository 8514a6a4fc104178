"""Check SCD Type 2 history against a Python reference that applies snapshots sequentially."""

from datetime import datetime, timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st

from fraudmart.operators.history import Dimension, apply_snapshots, get_versions_as_of
from tests.support.tables import timestamp_at, as_multiset, day, make_df

OPEN = datetime(2999, 12, 31, 23, 59, 59)
VALUE = st.sampled_from([None, "a", "b"])
SNAPSHOT = st.dictionaries(st.sampled_from("klmnop"), st.tuples(VALUE, VALUE))


def reference_history(snapshots, null_safe):
    open_versions, closed_versions = {}, []
    for index, snapshot in enumerate(snapshots):
        snapshot_ts = timestamp_at("00:00", 2 * index)
        for key, (values, effective_from) in list(open_versions.items()):
            pairs = zip(values, snapshot.get(key, ()))
            changed = any(
                a != b and (null_safe or None not in (a, b)) for a, b in pairs
            )
            if changed or key not in snapshot:
                effective_to = snapshot_ts - timedelta(seconds=1)
                closed_versions.append(
                    (
                        key,
                        *values,
                        int(key not in snapshot),
                        effective_from,
                        effective_to,
                    )
                )
                del open_versions[key]
        for key, values in snapshot.items():
            open_versions.setdefault(key, (values, snapshot_ts))
    return closed_versions + [
        (key, *values, 0, effective_from, OPEN)
        for key, (values, effective_from) in open_versions.items()
    ]


def build_history(spark, snapshots, indices, null_safe=False, history=None):
    rows = [
        (day(2 * n), key, *values)
        for n in indices
        for key, values in snapshots[n].items()
    ]
    return apply_snapshots(
        Dimension("key", ("x", "y"), null_safe),
        make_df(spark, "batch_date date, key string, x string, y string", rows),
        [day(2 * n) for n in indices],
        history,
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(SNAPSHOT, min_size=4, max_size=6), st.integers(0, 4), st.booleans())
@example(
    [{"k": ("a", "a")}, {"k": (None, "a")}, {"k": ("b", None)}, {"k": ("b", "b")}],
    2,
    False,
)
@example([{"k": ("a", "a")}, {}, {"k": ("a", "a")}, {}], 3, False)
def test_batched_snapshots_match_sequential_application(
    spark, snapshots, split, null_safe
):
    initial_history = build_history(spark, snapshots, range(split), null_safe)
    history = build_history(
        spark, snapshots, range(split, len(snapshots)), null_safe, initial_history
    )
    assert as_multiset(history) == as_multiset(reference_history(snapshots, null_safe))


def test_version_validity_bounds_are_inclusive(spark):
    history = build_history(spark, [{"k": ("a", "a")}, {"k": ("b", "a")}, {}], range(3))
    timestamps = [
        timestamp_at("23:59:59", -1),
        timestamp_at("23:59:59", 1),
        timestamp_at("00:00", 2),
        timestamp_at("00:00", 4),
    ]
    result_df = get_versions_as_of(history, timestamps).select("as_of", "x")
    assert as_multiset(result_df) == as_multiset(
        [(timestamps[1], "a"), (timestamps[2], "b")]
    )
