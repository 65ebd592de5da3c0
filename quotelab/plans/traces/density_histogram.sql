-- Equal-width histograms of `samples`, which holds a `label`, its number of `bins` and a value `x`.
WITH ranges AS (
    SELECT
        label, bins, count(*) AS size, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS margin,
        min(x) - margin AS lo, max(x) + margin AS hi, (hi - lo) / bins AS width
    FROM samples GROUP BY label, bins
), counts AS (
    SELECT label, least(bins - 1, floor((bins * (x - lo)) / (hi - lo)))::INT AS bin, count(*) AS n
    FROM samples JOIN ranges USING (label, bins) GROUP BY ALL
)
SELECT
    unnest(label), bin, lo + bin * width AS lower_edge, lower_edge + width AS upper_edge, coalesce(n, 0) AS steps,
    steps / (size * width) AS density
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges) LEFT JOIN counts USING (label, bin)
