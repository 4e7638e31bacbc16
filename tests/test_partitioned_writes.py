"""Check that partitioned writes skip the sort, so task memory does not grow with the row count."""

from clickmill.sources.versions import VersionedTable


def test_partitioned_write_does_not_sort_rows(spark, tmp_path):
    session = spark.newSession()
    table = VersionedTable(session, str(tmp_path), partition_by=["status"])
    table.replace(session.range(100).selectExpr("id", "string(id % 2) AS status"))
    session._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        session._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(20)
    )
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    (write_plan,) = (plan for plan in plans if str(tmp_path) in plan)
    assert "Sort" not in write_plan
    assert sorted(map(tuple, table.read().collect())) == [
        (n, str(n % 2)) for n in range(100)
    ]
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "4"
