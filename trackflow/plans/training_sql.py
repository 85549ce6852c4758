"""DuckDB SQL equivalents of the queries in :mod:`trackflow.plans.training`."""

_EPOCHS_CTE = """
recorded AS (
    SELECT trial_id, generate_subscripts(epochs, 1)::INT AS epoch, unnest(epochs).val_loss AS val_loss,
           unnest(epochs).val_cosine_similarity AS val_cosine_similarity
    FROM tuning_trials)"""

REPLAY_EARLY_STOPPING = f"""
WITH {_EPOCHS_CTE},
judged AS (
    SELECT *, isfinite(val_loss) AND val_loss < coalesce(min(val_loss) FILTER (isfinite(val_loss)) OVER earlier, 'inf')
               AS improves
    FROM recorded
    WINDOW earlier AS (PARTITION BY trial_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
waiting AS (
    SELECT *, epoch - coalesce(max(epoch) FILTER (improves) OVER (PARTITION BY trial_id ORDER BY epoch), 0) AS waited
    FROM judged),
stops AS (SELECT trial_id, min(epoch) AS stop_epoch FROM waiting WHERE waited = 10 GROUP BY ALL),
best AS (
    SELECT trial_id, max(epoch) AS best_epoch, min(val_loss) AS best_val_loss
    FROM judged LEFT JOIN stops USING (trial_id)
    WHERE improves AND (stop_epoch IS NULL OR epoch <= stop_epoch) GROUP BY ALL)
SELECT trial_id, coalesce(len(epochs), 0)::INT AS epochs_recorded, stop_epoch, best_epoch, best_val_loss,
       coalesce(len(epochs) - stop_epoch, 0)::INT AS epochs_saved
FROM tuning_trials LEFT JOIN stops USING (trial_id) LEFT JOIN best USING (trial_id)"""

BEST_TRIALS = f"""
WITH {_EPOCHS_CTE},
figures AS (
    SELECT trial_id, 'val_loss' AS objective, min(val_loss) AS best_value, best_value AS badness
    FROM recorded WHERE isfinite(val_loss) GROUP BY trial_id
    UNION ALL SELECT trial_id, 'val_cosine_similarity', max(val_cosine_similarity), -max(val_cosine_similarity)
              FROM recorded WHERE isfinite(val_cosine_similarity) GROUP BY trial_id)
SELECT experiment_id, objective, trial_id, best_value, count(*) OVER (PARTITION BY experiment_id, objective) AS trials,
       coalesce(list_sort(list_filter(list_transform(assignments, lambda a: a.name || '=' || a.value),
                                      lambda setting: setting IS NOT NULL)), []) AS settings
FROM figures JOIN tuning_trials USING (trial_id) WHERE outcome = 'succeeded'
QUALIFY row_number() OVER (PARTITION BY experiment_id, objective ORDER BY badness, trial_id) = 1"""
