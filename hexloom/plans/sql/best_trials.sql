SELECT study, trial, score, params, count(*) OVER (PARTITION BY study) AS scored_trials,
       (SELECT count(DISTINCT trial) FROM tuning_trials WHERE study = scored.study) AS all_trials
FROM ${scored_trials} AS scored
QUALIFY row_number() OVER (PARTITION BY study ORDER BY score DESC, trial) = 1
