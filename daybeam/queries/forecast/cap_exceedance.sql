-- uses: build_training_set, backfill_hourly_caps
SELECT gtp, date_trunc('month', datetime_msc)::DATE AS month_start, count(*) AS n_hours,
       count(*) FILTER (fact > cap) AS n_exceeded,
       coalesce(sum(fact - cap) FILTER (fact > cap), 0) AS clipped_kwh, sum(fact) AS actual_kwh
FROM (SELECT *, datetime_msc::DATE - 1 AS run_date FROM build_training_set)
JOIN backfill_hourly_caps USING (run_date, gtp, hour)
GROUP BY ALL
