WITH tried AS (
    SELECT study, score, param, try_cast(params ->> param AS DOUBLE) AS value
    FROM (SELECT *, unnest(json_keys(params)) AS param FROM ${scored_trials} WHERE json_valid(params))
), placed AS (
    SELECT *, (value - min(value) OVER same) / nullif(max(value) OVER same - min(value) OVER same, 0) AS share
    FROM tried
    WHERE isfinite(value)
    WINDOW same AS (PARTITION BY study, param)
)
SELECT study, param, least(floor(5 * coalesce(share, 0)), 4)::INTEGER AS bin, min(value) AS lowest,
       max(value) AS highest, count(*) AS trials, avg(score) AS mean_score, max(score) AS best_score
FROM placed
GROUP BY 1, 2, 3
