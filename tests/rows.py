"""Small hand-built inputs."""

from __future__ import annotations

from engagekit.schemas import ACTIVITY

AS_OF = 1706659200  # 2024-01-31 00:00 UTC


def activity(spark, rows, ts=AS_OF - 3600):
    """Activity rows from ``(event_type, target_id, user_id, college_year)``
    tuples (or with a leading timestamp), numbered in order."""
    out = []
    for i, r in enumerate(rows, start=1):
        if len(r) == 5:
            t, e, tid, uid, yr = r
        else:
            t, (e, tid, uid, yr) = ts, r
        out.append((t, e, tid, None, uid, yr, "segment_1706600000_w1.log.gz", i))
    return spark.createDataFrame(out, ACTIVITY)


def most_rows(df, metric: str = "numOutputRows") -> int:
    """The most rows that one step of the plan of ``df`` made when it ran, or another metric of its steps."""
    def most(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return most(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return most(node.plan())
        made = node.metrics().get(metric)
        children = [node.children().apply(i) for i in range(node.children().size())]
        return max([made.get().value() if made.isDefined() else 0, *map(most, children)])

    return most(df._jdf.queryExecution().executedPlan())
