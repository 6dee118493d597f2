"""Helpers for inspecting a job's physical plans."""

from sparklane.session import in_session, create_isolated_session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def count_shuffled_rows(df) -> list[int]:
    """Execute the DataFrame with AQE disabled and return the number of rows written by each shuffle."""
    non_adaptive_df = in_session(
        create_isolated_session(
            df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ),
        df,
    )
    non_adaptive_df.collect()
    stack = [non_adaptive_df._jdf.queryExecution().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        stack += (node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


def record_checkpoints(monkeypatch, module) -> list[str]:
    """Patch the module's `checkpoint` and return a list that captures the physical plan of each later call."""
    plans, original_checkpoint = [], module.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    return plans
