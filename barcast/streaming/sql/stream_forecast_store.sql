-- The history after the whole log has been streamed.
-- uses: stored_forecasts
SELECT * FROM stored_forecasts
