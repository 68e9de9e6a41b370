SELECT *, min(trial) OVER (PARTITION BY study, best_score) AS best_trial,
       row_number() OVER (PARTITION BY study, best_score ORDER BY trial) - 1 AS trials_since_best
FROM (
    SELECT study, trial, score, max(score) OVER (PARTITION BY study ORDER BY trial) AS best_score
    FROM ${scored_trials}
)
