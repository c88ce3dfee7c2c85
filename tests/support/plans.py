"""Look at query plans."""

from pyspark.sql import DataFrame

# Steps that compare all pairs of rows or call Python row by row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_query_plan(df: DataFrame) -> str:
    """Return what ``explain`` prints; after an action it is the plan that ran."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    """Return a table after asserting that its plan has none of the unscalable steps."""
    plan = get_query_plan(df)
    assert not [step for step in UNSCALABLE_OPERATORS if step in plan]
    return df
