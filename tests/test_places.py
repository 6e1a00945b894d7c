"""The grid join and address matching against all pairs."""

import math
import random
import re

from rentscope.operators.address_match import geocode_fallback
from rentscope.operators.places import near_pairs, turnover_nearby


def apart(a, b):
    """Kilometres between two points, from the angle between their directions."""
    (lat, lon), (other, far) = ([math.radians(value) for value in point] for point in (a, b))
    x = [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    y = [math.cos(other) * math.cos(far), math.cos(other) * math.sin(far), math.sin(other)]
    cross = [x[1] * y[2] - x[2] * y[1], x[2] * y[0] - x[0] * y[2], x[0] * y[1] - x[1] * y[0]]
    return 6371 * math.atan2(math.hypot(*cross), sum(p * q for p, q in zip(x, y)))


def test_near_pairs_match_all_pairs(spark):
    draw = random.Random(4)
    centres = [(43.65, -79.38), (-0.001, 0.0), (10.0, 180.0), (89.99, 20.0), (-89.999, -60.0), (71.3, -179.99)]
    points = set()
    for lat, lon in centres:
        for _ in range(60):
            wide = 0.04 / max(math.cos(math.radians(lat)), 1e-3)
            there = lon + draw.uniform(-wide, wide)
            points.add((min(max(lat + draw.uniform(-0.04, 0.04), -90.0), 90.0), (there + 180) % 360 - 180))
    points = sorted(points)
    found = near_pairs(spark.createDataFrame(points, "latitude double, longitude double"), 2.0).collect()
    got = [(tuple(row.here), tuple(row.there)) for row in found]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in points for b in points if apart(a, b) <= 2}


def test_turnover_counts_every_stay_around_a_place(spark):
    stays = [("a", None), ("a", 5), ("b", 7), ("c", None), ("d", 9), ("e", 1)]
    places = [("a", 43.0, -79.0), ("b", 43.0, -79.0), ("c", 43.01, -79.0), ("d", 43.5, -79.0), ("e", None, -79.0)]
    got = turnover_nearby(
        spark.createDataFrame(stays, "url string, end_run_id bigint"),
        spark.createDataFrame(places, "url string, latitude double, longitude double"),
    )
    assert {tuple(row) for row in got.collect()} == {
        (43.0, -79.0, 4, 2, 0.5), (43.01, -79.0, 4, 2, 0.5), (43.5, -79.0, 1, 1, 1.0)
    }


def words(address):
    return [word.lower() for word in re.findall(r"[^\W_]+", address)]


def test_address_match_equals_all_pairs(spark):
    draw = random.Random(8)
    streets = ["Oak", "Élm", "King", "Queen", "Street", "Avenue", "W", "East", "St", "12"]
    made = {f"{draw.randint(1, 3)} " + " ".join(draw.choices(streets, k=draw.randint(0, 4))) for _ in range(260)}
    made = sorted(made | {"3", "3.", "-", "N/A", ""})
    known = {one: (float(draw.randint(1, 2)), 1.0) for one in made[::2]}
    cache = [(one, *place) for one, place in known.items()] + [("1 Failed Street", None, None)]
    known = {one: place for one, place in known.items() if one not in ("", "N/A")}
    want = {}
    for one in made:
        if one in ("", "N/A"):
            continue
        scores = {}
        for other in known:
            mine, theirs = words(one), words(other)
            if mine and theirs and mine[0] == theirs[0]:
                score = len(set(mine) & set(theirs)) / len(set(mine) | set(theirs))
                if score >= 0.6:
                    scores.setdefault(score, []).append(other)
        best = scores.get(max(scores, default=0), [])
        want[one] = (None, None, None, None)
        if one in known:
            want[one] = (one, 1.0, *known[one])
        elif len({known[other] for other in best}) == 1:
            want[one] = (min(best), max(scores), *known[min(best)])
    got = geocode_fallback(
        spark.createDataFrame([(one,) for one in [*made, *made, None]], "address string"),
        spark.createDataFrame(cache, "address string, lat double, lon double"),
    ).collect()
    assert len(got) == len(want)
    assert {row.address: tuple(row)[1:] for row in got} == want
