"""Tests that compare serial number matching and grouping with brute-force results."""

from collections import Counter
from random import Random

from meterflow.operators import identity
from tests.support import day, reading, make_readings_df, records


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_serial_suggestions_match_brute_force(either):
    rng = Random(8)
    serials = [
        "ab1:" + "".join(rng.choices("aA1:äÄ😀", k=rng.randint(1, 4)))
        for _ in range(500)
    ]
    serials += [*("n" * length for length in range(58, 68) for _ in range(length - 57))]
    counts = Counter(serial for serial in serials if len(serial) >= 6)
    ascii_upper = {serial: serial.encode().upper().decode() for serial in counts}
    expected = []
    for serial in sorted(counts):
        more_frequent = (other for other in counts if counts[other] > counts[serial])
        candidates = [
            (
                edit_distance(ascii_upper[serial], ascii_upper[other]),
                -counts[other],
                other,
            )
            for other in more_frequent
        ]
        distance, _, best_match = min(candidates, default=(2, 0, None))
        if distance <= 1:
            expected.append(
                (serial, best_match, distance, counts[serial], counts[best_match])
            )
    readings_df = make_readings_df(
        either, [reading(serial, None, None) for serial in [*serials, None, ""]]
    )
    result = records(identity.mistyped_serials(readings_df), "asset_id")
    assert [tuple(row.values()) for row in result] == expected


def test_identity_groups_resolve_chain_and_star_components(either):
    chain = [f"C{i:03}" for i in range(120)]
    edges = [*zip(chain, chain[1:]), *((f"S{i}", "0") for i in range(90))]
    edges += [
        ("self", "self"),
        ("lone", None),
        ("", "other"),
        (None, None),
        ("B", "A "),
        ("A", "B"),
    ]
    readings_df = make_readings_df(
        either, [reading(a, day(1), 5.0, alt_id=b) for a, b in edges]
    )
    expected = dict.fromkeys(chain, ("C000", 120))
    expected |= dict.fromkeys(["0", *(f"S{i}" for i in range(90))], ("0", 91))
    expected |= {serial: (serial, 1) for serial in ("self", "lone", "other")}
    expected |= dict.fromkeys("AB", ("A", 2))
    groups = records(identity.identity_groups(readings_df))
    assert len(groups) == len(expected)
    assert {
        row["serial"]: (row["group_id"], row["group_size"]) for row in groups
    } == expected
