"""The place register and the map tiles against plain versions."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest

from regionstats.plans.places import place_register
from regionstats.plans.shapes import Shapes
from regionstats.plans.state_map import STATE_OBJECT


def test_spellings_of_one_place(spark):
    # made-up names and squares
    def square(x):
        return [[x, 0], [x + 2, 0], [x + 2, 2], [x, 2], [x, 0]]

    shapes = [{"type": "Polygon", "arcs": [[i]], "properties": {"NAME_1": name}} for i, name in enumerate(["NorthHill", "Lake", "Sea", None])]
    body = {"type": "Topology", "arcs": [square(0), square(4), square(5), square(20)],
            "objects": {"adm1": {"type": "GeometryCollection", "geometries": shapes}}}
    docs = spark.createDataFrame([(1, "a", json.dumps(body))], "doc_id long, path string, body string")
    states = [(name,) for name in ("North Hill", "north hill", "Zeta", None, "Zeta")]
    offences, population = (spark.createDataFrame(rows, "state string") for rows in (states, [("Alpha",), ("Zeta ",)]))
    aliases = spark.createDataFrame([("Lake", "Alpha"), ("Old", "Older")], "alias string, name string")
    labels = spark.createDataFrame([("N. Hill", 1.0, 1.0), ("N. Hill", None, 1.0), ("Both", 5.5, 1.0), ("West Lake", 4.5, 1.0), ("Nowhere", 50.0, 1.0),
                                    ("Old", 1.0, 1.0), ("Unnamed", 21.0, 1.0)], "state string, longitude double, latitude double")
    got = {r.spelling: (r.place, r.in_offences, r.in_population, r.in_shapes, r.in_labels) for r in
           place_register(Shapes(docs, STATE_OBJECT), offences, population, aliases, labels).collect()}
    hill, lake = "North Hill", "Alpha"
    assert got == {
        hill: (hill, True, False, False, False), "north hill": (hill, True, False, False, False),
        "NorthHill": (hill, False, False, True, False), "N. Hill": (hill, False, False, False, True),
        "Zeta": ("Zeta", True, False, False, False), "Zeta ": ("Zeta", False, True, False, False),
        lake: (lake, False, True, False, False), "Lake": (lake, False, False, True, False), "West Lake": (lake, False, False, False, True),
        "Sea": ("Sea", False, False, True, False), "Both": ("Both", False, False, False, True),
        "Nowhere": ("Nowhere", False, False, False, True), "Unnamed": ("Unnamed", False, False, False, True),
        "Old": ("Old", False, False, False, True), "Older": ("Old", False, False, False, False)}


def inside(rings, x, y):
    odd = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, np.roll(ring, -1, axis=0), strict=True):
            odd ^= (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    return odd
