SELECT run_id, floor(epoch_us(tick_ts) * 0.001)::BIGINT AS tick_ts, tick_value FROM rate_ticks
