"""Analysis of recorded hyperparameter searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from trackflow.functions.numeric import is_finite, null_to_zero

PATIENCE = 10
# Maps each objective to the sign that makes lower values better: 1 to minimize, -1 to maximize.
OBJECTIVES = {"val_loss": 1, "val_cosine_similarity": -1}


def simulate_early_stopping(trials: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Return each trial's early-stopping epoch and best epoch, using one array aggregate per row and no shuffle."""

    def build_state(
        epoch: Column, stop_epoch: Column, best_epoch: Column, best_loss: Column
    ) -> Column:
        return struct(
            epoch.alias("epoch"),
            stop_epoch.alias("stop"),
            best_epoch.alias("best"),
            best_loss.alias("loss"),
        )

    def update_state(state: Column, loss: Column) -> Column:
        epoch = state["epoch"] + 1
        has_improved = is_finite(loss) & (
            state["loss"].isNull() | (loss < state["loss"])
        )
        stop_epoch = when(epoch - null_to_zero(state["best"]) >= patience, epoch)
        return (
            when(state["stop"].isNotNull(), state)
            .when(has_improved, build_state(epoch, state["stop"], epoch, loss))
            .otherwise(build_state(epoch, stop_epoch, state["best"], state["loss"]))
        )

    null_epoch = lit(None).cast("int")
    initial_state = build_state(
        lit(0), null_epoch, null_epoch, lit(None).cast("double")
    )
    simulated = trials.select(
        "trial_id",
        null_to_zero(array_size("epochs.val_loss")).alias("epochs_recorded"),
        aggregate("epochs.val_loss", initial_state, update_state).alias("end"),
    )
    return simulated.select(
        "trial_id",
        "epochs_recorded",
        col("end.stop").alias("stop_epoch"),
        col("end.best").alias("best_epoch"),
        col("end.loss").alias("best_val_loss"),
        null_to_zero(col("epochs_recorded") - col("end.stop")).alias("epochs_saved"),
    )


def select_best_trials(trials: DataFrame) -> DataFrame:
    """Return the best successful trial per experiment and objective, omitting incomplete ``assignments`` entries."""

    def get_best_score(objective: str, sign: int) -> Column:
        min_score = array_min(
            transform(
                F.filter(f"epochs.{objective}", is_finite), lambda value: value * sign
            )
        )
        return struct(
            lit(objective).alias("objective"),
            lit(sign).alias("sign"),
            min_score.alias("lowest"),
        )

    valid_assignments = F.filter(
        "assignments", lambda item: item["name"].isNotNull() & item["value"].isNotNull()
    )
    candidates = trials.filter(col("outcome") == "succeeded").select(
        "experiment_id",
        "trial_id",
        coalesce(valid_assignments, array()).alias("assignments"),
        inline(
            array(
                *(
                    get_best_score(objective, sign)
                    for objective, sign in OBJECTIVES.items()
                )
            )
        ),
    )
    trial_result = struct(
        "trial_id", (col("lowest") * col("sign")).alias("best_value"), "assignments"
    )
    return (
        candidates.filter(isnotnull("lowest"))
        .groupBy("experiment_id", "objective")
        .agg(
            min_by(trial_result, struct("lowest", "trial_id")).alias("winner"),
            count("*").alias("trials"),
        )
        .select("experiment_id", "objective", "winner.*", "trials")
    )
