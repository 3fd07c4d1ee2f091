-- uses: panel_cells
SELECT column_name, count(text) AS non_null_count, coalesce(any_value(description), '') AS description,
       round(avg(x), 4) AS mean, round(stddev_samp(x), 4) AS std, round(min(x), 4) AS min,
       round(quantile_cont(x, 0.25), 4) AS q25, round(quantile_cont(x, 0.5), 4) AS q50,
       round(quantile_cont(x, 0.75), 4) AS q75, round(max(x), 4) AS max
FROM (SELECT *, if(isfinite(value), value, NULL) AS x FROM panel_cells)
LEFT JOIN column_descriptions USING (column_name)
GROUP BY column_name
