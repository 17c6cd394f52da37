"""Robust town centres and typo-tolerant town names."""

from __future__ import annotations

import pytest

from marketflow.plans.geography import city_typo_merge, robust_centroids
from tests.rawdata import table


def geo(spark, rows):
    return table(spark, "geolocation", [{"geolocation_zip_code_prefix": z, "geolocation_city": c,
                                         "geolocation_lat": la, "geolocation_lng": ln, "geolocation_state": "SP"}
                                        for z, c, la, ln in rows])


def test_far_rows_are_trimmed(spark):
    rows = [(1, "a", -23.5, -46.6)] * 10 + [(1, "a", -22.0, -46.6), (2, "b", -10.0, -40.0),
                                            (3, "c", 0.0, -40.0), (3, "c", 2.0, -40.0)]
    out = {r.zip: r for r in robust_centroids(geo(spark, rows)).collect()}
    assert out[1].rows_kept == 10 and out[1].lat == pytest.approx(-23.5) and out[1].iterations == 2
    assert out[2].rows_kept == 1 and out[2].iterations == 1
    # Both rows of zip 3 lie over 50 km from their mean: the first step keeps
    # nothing, so the starting centre stays.
    assert (out[3].lat, out[3].rows_kept, out[3].iterations) == (pytest.approx(1.0), 2, 1)


def test_one_typo_links_merge_transitively(spark):
    rows = [(1, c, -1.0, -1.0) for c in ["sao joao"] * 3 + ["sao jaoo", "sao joa", "sa joa", "rio"]] + \
           [(2, "sao jaoo", -1.0, -1.0)]
    out = {(r.zip, r.city): r for r in city_typo_merge(geo(spark, rows)).collect()}
    assert {k[1] for k in out if k[0] == 1 and out[k].canonical_city == "sao joao"} == \
        {"sao joao", "sao jaoo", "sao joa", "sa joa"}
    assert out[(1, "sao joao")].component_rows == 6
    assert out[(1, "rio")].canonical_city == "rio" and out[(1, "rio")].component_rows == 1
    assert out[(2, "sao jaoo")].canonical_city == "sao jaoo"
