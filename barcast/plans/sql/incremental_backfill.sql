-- The stored bars and the updates after them.
-- uses: stored_bars, primary_updates
SELECT *, false AS is_new FROM stored_bars
UNION ALL
SELECT * EXCLUDE (fetched_at, last_date), true FROM primary_updates WHERE trade_date > last_date
