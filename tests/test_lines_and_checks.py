"""Raw export line rules, row validation rules and hotspot regions."""

from __future__ import annotations

import pytest
from crashlens.schema import CRASH_SCHEMA

# Made-up export lines covering each rule; the tuple gives the expected kind
# and reason.
LINES = [
    ("Year,Month,Day,Weekend?,Hour,Collision Type,Injury Type,Primary Factor,Reported Location,Latitude,Longitude", "header", None),
    ("\ufeffyear,month,day,weekend,hour,collision_type,injury_type,primary_factor,reported_location,latitude,longitude\r", "header", None),
    ("", "blank", None),
    ("   \t", "blank", None),
    ("\r", "blank", None),
    ("2011,4,20,Weekday,200,Cyclist,Incapacitating,TAILGATING,ZEPHYR PKWY & KESTREL,41.665483,-84.984815", "good", None),
    ("2011,4,20,Weekday,200,Cyclist,Incapacitating,TAILGATING,\"MILL RD, 200 FT N OF \"\"OLD\"\" BRIDGE\",41.6,-84.9\r", "good", None),
    (",,,,,,,,,,", "good", None),
    ("2006,4,26,Weekday,1400,2-Car,No injury/unknown,IMPROPER TURN,\"UNCLOSED N PRAIRIE,41.60895,-85.059942", "bad", "unclosed_quote"),
    ("2,011,4,20,Weekday,200,Cyclist,Incapacitating,TAILGATING,X,41.6,-84.9", "bad", "field_count"),
    ("2011,4,20", "bad", "field_count"),
    ("2011,4,20,Weekday,900.0,Cyclist,Incapacitating,TAILGATING,X,41.6,-84.9", "bad", "bad_number"),
    ("2011,4,20,Weekday,900,Cyclist,Incapacitating,TAILGATING,X,41.6,-84.9W", "bad", "bad_number"),
    ("99999999999,4,20,Weekday,900,Cyclist,Incapacitating,TAILGATING,X,41.6,-84.9", "bad", "bad_number"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(
        [("f.csv", i + 1, line) for i, (line, _, _) in enumerate(LINES)],
        "file_name STRING, line_no INT, line STRING",
    )


def _row(**kw):
    base = dict(year=2011, month=4, day=20, weekend="Weekday", hour=200, collision_type="Cyclist",
                injury_type="Incapacitating", primary_factor="TAILGATING", reported_location="X",
                latitude=41.6, longitude=-84.9)
    base.update(kw)
    return tuple(base[c] for c in CRASH_SCHEMA.fieldNames())


def _components_by_hand(cells):
    cells = set(cells)
    label = {}
    for start in sorted(cells):
        if start in label:
            continue
        stack, seen = [start], {start}
        while stack:
            a, b = stack.pop()
            for da in (-1, 0, 1):
                for db in (-1, 0, 1):
                    n = (a + da, b + db)
                    if n in cells and n not in seen:
                        seen.add(n)
                        stack.append(n)
        for c in seen:
            label[c] = min(seen)
    return label


def test_label_normal_form():
    from crashlens.functions.text import normal_form_text

    assert normal_form_text("  kestrel pkwy \t& state rd 9 ") == "KESTREL PKWY & STATE RD 9"
    assert normal_form_text("Cañon") == "CAÑON" != normal_form_text("Canon")
    assert normal_form_text(None) is None
