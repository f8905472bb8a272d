"""Boundary documents read from raw GeoJSON files.

The features below are made-up squares, not real borders.
"""

import json
import os

from tradeflow.sources.boundaries import boundary_features, read_geojson

SQUARE = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}
MULTI = {"type": "MultiPolygon", "coordinates": [[[[0, 0], [2, 0], [2, 2], [0, 0]]]]}


def test_geojson_files_give_one_row_per_feature(spark, scratch):
    folder = os.path.join(scratch, "geo")
    os.makedirs(folder)
    docs = {
        "a.geojson": [("Xland", "XL", SQUARE), ("Yland", None, MULTI), (None, None, SQUARE)],
        "b.geojson": [("Xland", "XL", MULTI), ("Zland", "ZL", None)],
    }
    for name, feats in docs.items():
        doc = {
            "type": "FeatureCollection",
            "features": [
                {"type": "Feature", "properties": {"name": n, "iso_code": iso}, "geometry": g}
                for n, iso, g in feats
            ],
        }
        with open(os.path.join(folder, name), "w") as fh:
            json.dump(doc, fh, indent=2)
    rows = boundary_features(read_geojson(spark, folder)).collect()
    got = sorted(
        (os.path.basename(r["file_path"]), r["feature_index"], r["name"], r["iso_code"], r["geometry_type"])
        for r in rows
    )
    assert got == [
        ("a.geojson", 0, "Xland", "XL", "Polygon"),
        ("a.geojson", 1, "Yland", None, "MultiPolygon"),
        ("a.geojson", 2, None, None, "Polygon"),
        ("b.geojson", 0, "Xland", "XL", "MultiPolygon"),
        ("b.geojson", 1, "Zland", "ZL", None),
    ]
    square = next(r for r in rows if r["name"] == "Xland" and r["geometry_type"] == "Polygon")
    assert json.loads(square["geometry"]) == SQUARE
