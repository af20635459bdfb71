"""Physical plans: scans, joins and the absence of Python evaluation."""

from farelens.operators import fares
from farelens.operators.ingest import ingest_offer_lines
from farelens.plans import profile_queries as PQ
from farelens.sources.tables import read_offer_lines

LABELS = ["short", "medium", "long"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _facts(spark, sf):
    return fares.route_facts(ingest_offer_lines(read_offer_lines(spark, sf), [], fares.FACT_FIELDS))


def test_single_scan_job_has_no_join_and_no_python(spark, sf_tiny):
    plan = _plan(fares.seasonal_fares_single_scan(_facts(spark, sf_tiny), LABELS))
    assert "Join" not in plan
    assert "Python" not in plan
    # The line is split once, in a projection: no filter repeats the split or the conversions.
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("split(" in line or "regexp_extract" in line for line in filters)


def test_two_pass_job_broadcasts_the_class_table(spark, sf_tiny):
    plan = _plan(fares.seasonal_fares(_facts(spark, sf_tiny), LABELS))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan
    # Null checks inferred for the join stay above the parsing generator.
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("split(" in line or "element_at" in line for line in filters)


def test_profile_plans_stay_in_the_jvm(spark, sf_tiny):
    for q in (PQ.describe_columns, PQ.histograms, PQ.category_dictionary, PQ.correlation_matrix):
        assert "Python" not in _plan(q(spark, sf_tiny))


def test_scan_prunes_columns_and_pushes_filters(spark, sf_tiny):
    from pyspark.sql import functions as F

    from farelens.sources.tables import read_itineraries

    df = read_itineraries(spark, sf_tiny).filter(F.col("isNonStop")).select("legId")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(isNonStop), EqualTo(isNonStop,true)]" in plan
    assert "ReadSchema: struct<legId:string,isNonStop:boolean>" in plan
