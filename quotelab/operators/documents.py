"""Parse the settings and evaluation reports stored with each run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions.documents import has_type, try_parse_json

# When enabled, the last value of a duplicate JSON key is kept. Otherwise, duplicate keys make the document invalid.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def effective_settings(runs: DataFrame) -> DataFrame:
    """Resolve each run's effective settings. A later layer overrides a whole section, not individual entries."""
    entries = (
        runs.selectExpr("run_id", "posexplode(config_entries) AS (listed, entry)")
        .selectExpr(
            "run_id",
            "listed",
            "entry.*",
            "substring_index(entry.param, '.', 1) AS section",
        )
        .where("layer IS NOT NULL AND param IS NOT NULL")
    )
    return (
        entries.withColumn(
            "top_layer", F.max("layer").over(Window.partitionBy("run_id", "section"))
        )
        .where("layer = top_layer")
        .groupBy("run_id", "section", "param", "layer")
        .agg(F.max_by("setting", "listed").alias("setting"))
        .drop("section")
    )


def parse_reports(documents: DataFrame, key: str) -> DataFrame:
    """Parse each `report_json` into its `report_kind` and numeric metrics per agent.

    The kind is `comparison`, `evaluation`, `other` or `invalid`.
    """
    results, name, metrics = (
        F.variant_get("document", f"$.{field}", "variant")
        for field in ("results", "agent_name", "metrics")
    )
    is_comparison = has_type(results, "OBJECT")
    is_evaluation = has_type(name, "STRING") & has_type(metrics, "OBJECT")
    kind = (
        F.when(F.isnull("document"), "invalid")
        .when(is_comparison, "comparison")
        .when(is_evaluation, "evaluation")
    )
    single_agent = F.array(
        F.struct(name.cast("string").alias("key"), metrics.alias("value"))
    )
    agents = (
        F.when(is_comparison, _filter_json_members(results, "OBJECT"))
        .when(is_evaluation, single_agent)
        .otherwise(F.array())
    )
    parsed = documents.where("report_json IS NOT NULL").select(
        key, try_parse_json("report_json").alias("document")
    )
    return parsed.select(
        key,
        kind.otherwise("other").alias("report_kind"),
        F.flatten(F.transform(agents, _extract_numeric_metrics)).alias("metrics"),
    )


def _filter_json_members(obj: Column, *types: str) -> Column:
    """Return the `key` and `value` of each JSON object member whose value has one of the given types."""
    return F.filter(
        F.map_entries(obj.cast("map<string, variant>")),
        lambda member: has_type(member["value"], *types),
    )


def _extract_numeric_metrics(agent: Column) -> Column:
    def to_metric_struct(metric: Column) -> Column:
        value = metric["value"].cast("double").alias("metric_value")
        return F.struct(
            agent["key"].alias("agent_name"), metric["key"].alias("metric"), value
        )

    return F.transform(
        _filter_json_members(agent["value"], "BIGINT", "DECIMAL", "DOUBLE"),
        to_metric_struct,
    )


def report_metrics(reports: DataFrame, key: str) -> DataFrame:
    """Flatten parsed reports into one row per document, agent and metric."""
    flattened = reports.select(key, "report_kind", F.inline("metrics"))
    return flattened.select(key, "agent_name", "metric", "report_kind", "metric_value")
