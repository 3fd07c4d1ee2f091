-- uses: panel_cells
SELECT entity, column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT *, if(isfinite(value), value, NULL) AS x FROM panel_cells WHERE dtype IN ('int', 'double'))
GROUP BY ALL
