"""Country boundary documents (GeoJSON feature collections).

Boundaries arrive either as a table with one row per document and a
``features`` array, or as raw GeoJSON files.  Both are read with a declared
nested schema.  ``geometry`` is kept as GeoJSON text so that ``Polygon`` and
``MultiPolygon`` share one column; its ``type`` member is parsed out
separately and is NULL when the text is missing or does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROPERTIES = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("iso_code", T.StringType())]
)
FEATURE = T.StructType(
    [
        T.StructField("feature_type", T.StringType()),
        T.StructField("properties", PROPERTIES),
        T.StructField("geometry", T.StringType()),
    ]
)
BOUNDARY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("collection_type", T.StringType()),
        T.StructField("features", T.ArrayType(FEATURE)),
    ]
)
# Raw GeoJSON: the member names of the format itself.
GEOJSON_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("properties", PROPERTIES),
                        T.StructField("geometry", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)
GEOMETRY_TYPE = T.StructType([T.StructField("type", T.StringType())])


def read_boundary_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of boundary documents, read with its declared schema."""
    return spark.read.schema(BOUNDARY_TABLE_SCHEMA).parquet(path)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON files as boundary documents, one row per file.

    Each file is one JSON document, so files are the unit of parallelism.
    Geometry objects are kept as their JSON text.
    """
    raw = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", True).json(path)
    feats = F.transform(
        "features",
        lambda f: F.struct(
            f["type"].alias("feature_type"),
            f["properties"].alias("properties"),
            f["geometry"].alias("geometry"),
        ),
    )
    return raw.select(
        F.input_file_name().alias("file_path"),
        F.col("type").alias("collection_type"),
        feats.cast(T.ArrayType(FEATURE)).alias("features"),
    )


def geometry_type(geometry) -> F.Column:
    """The ``type`` member of GeoJSON geometry text; NULL when it does not parse.

    Read as the only element of a list, so that text with anything after the
    object doesn't parse.
    """
    wrapped = F.from_json(F.concat(F.lit("["), geometry, F.lit("]")), T.ArrayType(GEOMETRY_TYPE))
    return F.when(F.size(wrapped) == 1, wrapped[0]["type"])


def boundary_features(documents: DataFrame) -> DataFrame:
    """One row per feature of every document, with its 0-based position.

    Features with no name or no geometry are kept as they are.
    """
    exploded = documents.select("file_path", F.posexplode("features").alias("pos", "f"))
    return exploded.select(
        "file_path",
        F.col("pos").cast("int").alias("feature_index"),
        F.col("f.properties.name").alias("name"),
        F.col("f.properties.iso_code").alias("iso_code"),
        geometry_type(F.col("f.geometry")).alias("geometry_type"),
        F.col("f.geometry").alias("geometry"),
    )
