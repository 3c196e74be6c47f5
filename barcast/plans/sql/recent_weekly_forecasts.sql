-- The ranking history of each symbol's newest forecast.
-- uses: ranking_histories, stored_forecasts
SELECT * FROM ranking_histories
SEMI JOIN (SELECT symbol, max(trade_date) AS as_of FROM stored_forecasts GROUP BY symbol)
    USING (symbol, as_of)
