WITH timed AS (
    SELECT tenant_id, op_type,
           CASE WHEN abs(epoch_us(event_ts) - epoch_us(arrived_ts)) <= 3600000000 THEN epoch_us(event_ts) END AS moment
    FROM doc_changes
), pauses AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY tenant_id ORDER BY moment) AS pause FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY tenant_id ORDER BY moment) AS session_no
    FROM pauses
)
SELECT tenant_id, floor(min(moment) * 0.001)::BIGINT AS first_ts, floor(max(moment) * 0.001)::BIGINT AS last_ts,
       count(*) AS n_rows, count(*) FILTER (op_type = 'delete') AS n_deletes
FROM numbered
GROUP BY tenant_id, moment IS NULL, session_no
