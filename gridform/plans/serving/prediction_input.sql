-- job: build_prediction_input
-- uses: entrant_features
SELECT * EXCLUDE (source) FROM entrant_features WHERE source = 'typed'
