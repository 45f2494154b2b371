"""Film search copy maintenance: hand-built events and a brute-force replay of the real feed."""

import os
import random
import unicodedata

import pyarrow.parquet as pq
import pytest

from reelhouse.operators import changes as Ch
from reelhouse.plans import jobs

EVENTS_SCHEMA = ("seq long, op string, old_film_id long, old_title string, "
                 "old_description string, new_film_id long, new_title string, "
                 "new_description string, changed_at timestamp")


def _fold(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()


def _differs(a, b, text):
    if a is None or b is None:
        return False
    return (_fold(a) != _fold(b)) if text else a != b


def replay(rows, events, ops):
    """Plain-Python replay of the change feed, one event at a time in seq order."""
    state = [list(r) for r in rows]
    seen = set()
    for ev in sorted(events, key=lambda e: e["seq"]):
        if ev["seq"] in seen or ev["op"] not in ops:
            continue
        seen.add(ev["seq"])
        if ev["op"] == "I":
            state.append([ev["new_film_id"], ev["new_title"], ev["new_description"]])
        elif ev["op"] == "U":
            if not (_differs(ev["old_title"], ev["new_title"], True)
                    or _differs(ev["old_description"], ev["new_description"], True)
                    or _differs(ev["old_film_id"], ev["new_film_id"], False)):
                continue
            for row in state:
                if row[0] == ev["old_film_id"]:
                    row[:] = [ev["new_film_id"], ev["new_title"], ev["new_description"]]
        elif ev["op"] == "D":
            state = [row for row in state if row[0] != ev["old_film_id"]]
    return sorted(tuple(r) for r in state)


def _event(seq, op, old, new):
    o = old or (None, None, None)
    n = new or (None, None, None)
    return {"seq": seq, "op": op, "old_film_id": o[0], "old_title": o[1],
            "old_description": o[2], "new_film_id": n[0], "new_title": n[1],
            "new_description": n[2], "changed_at": None}


def _hand_built():
    # Made-up catalogue rows and change events for the test.
    rows = [(1, "ALPHA", "first"), (2, "BETA", "second"), (3, "GAMMA", None), (4, "DELTA", "x"),
            (5, "ÉPSILON", "five")]
    events = [
        _event(1, "U", (1, "ALPHA", "first"), (1, "ALPHA", None)),        # to NULL: no change
        _event(2, "U", (2, "BETA", "second"), (2, "beta", "second")),     # case only: no change
        _event(3, "U", (3, "GAMMA", None), (30, "GAMMA", None)),          # id move
        _event(4, "U", (30, "GAMMA", None), (300, "GAMMA II", None)),     # chained move
        _event(5, "U", (99, "NOPE", "n"), (98, "NOPE", "m")),             # target absent
        _event(6, "D", (4, "DELTA", "x"), None),
        _event(7, "I", None, (6, "ZETA", "new")),
        _event(7, "I", None, (6, "ZETA", "new")),                         # redelivered
        _event(8, "U", (6, "ZETA", "new"), (6, "ZETA", "newer")),
        _event(9, "U", (5, "ÉPSILON", "five"), (5, "EPSILON", "five")),   # accent only
        _event(10, "U", (2, "BETA", "second"), (2, "BETA", "other")),
    ]
    return rows, events


def test_hand_built_feed(spark):
    rows, events = _hand_built()
    text = spark.createDataFrame(rows, Ch.FILM_TEXT_SCHEMA)
    feed = spark.createDataFrame(events, EVENTS_SCHEMA)
    for ops in [("U",), ("I", "U", "D")]:
        got = sorted(tuple(r) for r in Ch.apply_film_changes(text, feed, ops).collect())
        assert got == replay(rows, events, ops)
    full = dict((r[0], r[1:]) for r in Ch.apply_film_changes(text, feed).collect())
    assert full[300] == ("GAMMA II", None)
    assert full[1] == ("ALPHA", "first") and full[2] == ("BETA", "other")
    assert 4 not in full and full[6] == ("ZETA", "newer") and full[5] == ("ÉPSILON", "five")


def test_random_moves_between_few_large_ids(spark):
    # Made-up events: films move in circles, leave, return and share ids, all above 2**53.
    rng = random.Random(11)
    base = 2**53 + 1
    rows = [(base + i % 6, f"START {i}", None) for i in range(8)]
    events = []
    for seq in range(60):
        old = (base + rng.randrange(8), f"OLD {seq}", "x")
        new = (rng.choice([old[0], base + rng.randrange(8)]), f"NEW {seq}", f"text {seq}")
        op = rng.choices("IUD", [2, 7, 1])[0]
        events.append(_event(seq, op, None if op == "I" else old, None if op == "D" else new))
    text = spark.createDataFrame(rows, Ch.FILM_TEXT_SCHEMA)
    for count in (20, 60):
        feed = spark.createDataFrame(events[:count], EVENTS_SCHEMA)
        for ops in [("U",), ("I", "U", "D")]:
            got = [tuple(r) for r in Ch.apply_film_changes(text, feed, ops).collect()]
            assert sorted(got, key=str) == sorted(replay(rows, events[:count], ops), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_job_matches_replay(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    film = pq.read_table(os.path.join(root, "film.parquet")).to_pylist()
    events = pq.read_table(os.path.join(root, "film_change.parquet")).to_pylist()
    rows = [(f["film_id"], f["title"], f["description"]) for f in film]
    got = sorted(tuple(r) for r in jobs.film_text_update(spark, root).collect())
    assert got == replay(rows, events, ("U",))
    full = Ch.apply_film_changes(Ch.film_text_from_film(jobs.source_for(spark, root).film),
                                 jobs.source_for(spark, root).film_change)
    assert sorted(tuple(r) for r in full.collect()) == replay(rows, events, ("I", "U", "D"))


def test_search_counts_whole_words(spark):
    # Made-up titles and descriptions for the test.
    text = spark.createDataFrame(
        [(1, "KA LOMI", "dar dar"), (2, "KAT", "lomidar"), (3, None, None), (4, "Ká", "DAR.")],
        Ch.FILM_TEXT_SCHEMA)
    got = dict(Ch.film_text_search(text, ["ka", "LOMI", "dar", "ka"]).collect())
    assert got == {1: 3, 4: 1}
