SELECT height_low_inches, count(*) AS n_docs, 1::BIGINT AS n_slices
FROM breeds
GROUP BY height_low_inches
