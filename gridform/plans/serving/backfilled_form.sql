-- job: backfill_serving_form
-- uses: form_features, form_before_race
SELECT season, round_number, driver, b.* EXCLUDE (race_season, race_number)
FROM form_features f
JOIN form_before_race b
    ON b.driver_id = f.driver_id AND race_season = season AND race_number = round_number
