SELECT breed, height_high_inches, height_low_inches, weight_high_lbs, weight_low_lbs,
       count(*) OVER () AS records
FROM breeds
