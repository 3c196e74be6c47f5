-- Where each listed symbol's next download starts.
-- uses: last_stored_dates
SELECT symbol, last_date, last_date + 1 AS request_from,
       ((SELECT max(trade_date) FROM daily_bars) - last_date)::INT AS days_behind
FROM watchlist LEFT JOIN last_stored_dates USING (symbol)
