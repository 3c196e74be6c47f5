-- The last write per symbol and date, with NaN and infinities as null.
SELECT symbol, trade_date,
       if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(close), close, NULL) AS close,
       if(isfinite(volume), volume, NULL) AS volume
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_id DESC) = 1
