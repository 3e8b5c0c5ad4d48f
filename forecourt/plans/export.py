"""Export the standard reports for a published model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from forecourt.operators.joins import union_by_name
from forecourt.plans.build import read_published_model
from forecourt.reports.suite import DEFAULT_FOCUS, STANDARD_REPORTS, Report, ReportFocus
from forecourt.runtime.parallel import in_parallel
from forecourt.sources.namespace import Namespace


def export_reports(
    namespace: Namespace,
    target: Namespace | None = None,
    focus: ReportFocus = DEFAULT_FOCUS,
) -> DataFrame:
    """Overwrite the ``report_<name>`` tables in ``target`` and return one summary row per report.

    ``target`` defaults to the model's namespace.
    """
    model = read_published_model(namespace)
    batch_id = lit(model.raw.batch_id).alias("batch_id")

    def export_report(report: Report) -> DataFrame:
        report_df = (
            report.derive(model, focus).select("*", batch_id).orderBy(*report.order)
        )
        published_df = (target or namespace).publish(f"report_{report.name}", report_df)
        state_count = (
            count_distinct("state")
            if "state" in published_df.columns
            else lit(None).cast("bigint")
        )
        return published_df.agg(
            lit(report.name).alias("report"),
            count("*").alias("row_count"),
            state_count.alias("states"),
            batch_id,
        )

    return union_by_name(in_parallel(namespace.spark, export_report, STANDARD_REPORTS))
