SELECT epoch_ms(date_trunc('hour', make_timestamp(epoch_us(event_ts)))) AS window_start, op_type,
       count(*) AS n_rows, sum(integer_datum)::BIGINT AS integer_sum
FROM doc_changes
WHERE epoch_us(arrived_ts) - epoch_us(event_ts) <= 3600000000
GROUP BY window_start, op_type
