-- One row per boundary feature with its geometry type.
WITH features AS (
    SELECT file_path, CAST(i - 1 AS INT) AS feature_index, f.properties.name AS name,
           f.properties.iso_code AS iso_code, f.geometry AS geometry
    FROM (SELECT file_path, unnest(features) AS f, generate_subscripts(features, 1) AS i
          FROM boundary_files)
)
SELECT file_path, feature_index, name, iso_code,
       CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS geometry_type,
       geometry
FROM features
