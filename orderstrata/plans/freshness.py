"""Data freshness: how long changes take to propagate to each layer of the running serving pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.functions import rules, times
from orderstrata.operators.ordered import OrderedGroups, min_value
from orderstrata.operators.unions import union_all
from orderstrata.schemas import SECONDS

LAYERS = ("ods", "dwd", "wide", "serving")


def compute_change_delays(arrivals: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the seconds from each change's arrival until it is visible in each layer, with an outcome and a grade.

    Both inputs identify a version by ``feed``, ``id`` and ``seq``. Arrivals add ``arrived_at`` and ``must_be_served``;
    observations add the ``layer`` that published the version and ``seen_at``. A change counts as visible once its own
    or a later version of its row is published, because the join emits only the latest version in a batch.

    The outcome is ``served``; ``captured`` for a change that is expected to stop at the raw layer, such as a delete or
    a user without orders; or ``missing``. The grade is based on the last layer the change was required to reach.
    """
    version_key = ["feed", "id", "seq"]
    events = union_all(arrivals, observations)
    first_seen = [
        F.expr(f"min(IF(layer = '{layer}', seen_at, NULL)) AS {layer}")
        for layer in LAYERS
    ]
    versions = events.groupBy(*version_key).agg(
        F.min("arrived_at").alias("arrived_at"),
        F.bool_or("must_be_served").alias("must_be_served"),
        *first_seen,
    )
    later_first_seen = {f"later_{layer}": min_value(layer) for layer in LAYERS}
    timings = (
        OrderedGroups(arrivals, ["feed", "id"], "seq")
        .after(versions, **later_first_seen)
        .filter("arrived_at IS NOT NULL")
    )

    delays = {}
    for layer in LAYERS:
        visible_at = F.least(layer, f"later_{layer}")
        delay_seconds = times.seconds_between(
            "arrived_at", F.greatest(visible_at, "arrived_at")
        )
        delays[f"{layer}_seconds"] = F.when(visible_at.isNotNull(), delay_seconds).cast(
            SECONDS
        )
    outcome_sql = """CASE WHEN ods IS NULL THEN 'missing' WHEN serving_seconds IS NOT NULL THEN 'served'
        WHEN must_be_served THEN 'missing' ELSE 'captured' END"""
    final_delay = F.expr(
        "CASE outcome WHEN 'served' THEN serving_seconds WHEN 'captured' THEN ods_seconds END"
    )
    return (
        timings.withColumns(delays)
        .withColumn("outcome", F.expr(outcome_sql))
        .select(
            "feed",
            "seq",
            "id",
            *delays,
            "outcome",
            rules.latency_grade(final_delay).alias("grade"),
        )
    )
