-- uses: entrant_features
SELECT source, race_id, driver_id, feature_name, value
FROM entrant_features
UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS('_l5$|_l22$|_pole$|^grid_position$')))
UNION ALL
SELECT source, race_id, driver_id, 'circuit_name_' || circuit_name, 1
FROM entrant_features
WHERE circuit_slot IS NOT NULL
