SELECT study, trial, score, params, coalesce(scored_trials, 0) AS scored_trials, open_trials
FROM (
    SELECT study,
           count(*) FILTER (list_contains(states, 'RUNNING') AND NOT states && ['COMPLETE', 'FAIL']) AS open_trials
    FROM (SELECT study, trial, list(state) AS states FROM tuning_trials GROUP BY ALL)
    GROUP BY study
)
LEFT JOIN ${best_trials} USING (study)
